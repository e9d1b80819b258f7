WITH pairs AS (
    SELECT report_month, first_purchase_month, a, b
    FROM (SELECT customer_id, report_month, revenue AS b FROM activity)
    FULL JOIN (
        SELECT customer_id, (report_month + INTERVAL 1 MONTH)::DATE AS report_month, revenue AS a
        FROM activity
    ) USING (customer_id, report_month)
    JOIN first_purchases USING (customer_id)
)
SELECT report_month,
       coalesce(sum(a), 0) AS opening,
       coalesce(sum(b) FILTER (first_purchase_month = report_month), 0) AS first_time,
       coalesce(sum(b) FILTER (first_purchase_month < report_month AND a IS NULL), 0)
           AS reactivated,
       coalesce(sum(b - a) FILTER (b > a), 0) AS expansion,
       coalesce(sum(a - b) FILTER (a > b), 0) AS contraction,
       coalesce(sum(a) FILTER (b IS NULL), 0) AS churned,
       coalesce(sum(b), 0) AS closing
FROM months LEFT JOIN pairs USING (report_month) GROUP BY report_month
