WITH to_date AS (
    SELECT day, coalesce(sum(revenue), 0) AS revenue, count(DISTINCT customer_id) AS buyers
    FROM range(DATE '2023-12-01', DATE '2026-04-01', INTERVAL 1 DAY) d(day)
    LEFT JOIN sales ON report_month = date_trunc('month', day) AND created_at::DATE <= day
    GROUP BY day
)
SELECT report_date, now.revenue AS mtd_revenue, now.buyers AS mtd_buyers,
       prev.revenue AS prev_mtd_revenue, prev.buyers AS prev_mtd_buyers,
       (now.revenue - prev.revenue)::DOUBLE / abs(nullif(prev.revenue, 0)) * 100 AS revenue_growth
FROM days
JOIN to_date now ON now.day = report_date
JOIN to_date prev ON prev.day = report_date - INTERVAL 1 MONTH
