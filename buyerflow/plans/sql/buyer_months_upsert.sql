SELECT customer_id, report_month, count(*) AS purchases, sum(revenue) AS revenue,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM sales GROUP BY ALL
