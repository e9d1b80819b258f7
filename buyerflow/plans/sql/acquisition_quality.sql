SELECT f.platform, f.category, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (s.report_month = f.report_month + INTERVAL 1 MONTH)
           AS retained_next_month,
       sum(s.revenue) FILTER (s.created_at < f.created_at + INTERVAL 90 DAY) AS revenue_90d,
       revenue_90d::DOUBLE / customers AS revenue_per_customer
FROM (
    FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY created_at, txn_id, platform, category
    ) = 1
) f
JOIN sales s USING (customer_id)
WHERE year(f.created_at) IN (2024, 2025) GROUP BY f.platform, f.category
