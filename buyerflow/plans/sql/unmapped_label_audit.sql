SELECT dimension, raw_value, count(*) AS purchases, sum(revenue) AS revenue,
       min(report_month) AS first_month, max(report_month) AS last_month
FROM (
    SELECT 'platform' AS dimension, marketplace_name AS raw_value, *
    FROM window_sales WHERE platform_label IS NULL
    UNION ALL
    SELECT 'category', category_raw, * FROM window_sales WHERE category_label IS NULL
)
WHERE raw_value IS NOT NULL GROUP BY ALL
