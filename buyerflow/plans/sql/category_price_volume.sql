WITH sold AS (
    SELECT report_month, category, [variant_id] AS variant, count(*) AS n, sum(revenue) AS r
    FROM sales GROUP BY ALL
)
SELECT report_month, category,
       coalesce(sum(r0), 0) AS opening,
       (coalesce(sum((r0 * 100)::HUGEINT // n0 * (n - n0)), 0)::DECIMAL(36, 0) * 0.01)
           ::DECIMAL(38, 2) AS volume,
       coalesce(sum(r - r0), 0) - volume AS price,
       coalesce(sum(r) FILTER (n0 IS NULL), 0) AS added,
       coalesce(sum(r0) FILTER (n IS NULL), 0) AS dropped,
       opening + volume + price + added - dropped AS closing
FROM sold
FULL JOIN (
    SELECT (report_month + INTERVAL 1 MONTH)::DATE AS report_month, category, variant,
           n AS n0, r AS r0
    FROM sold
) USING (report_month, category, variant)
WHERE report_month IN (FROM months) GROUP BY report_month, category
