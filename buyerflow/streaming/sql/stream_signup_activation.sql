SELECT customer_id, registered_at, min(created_at) AS activated_at, count(*) AS purchases,
       sum(revenue) AS revenue
FROM (SELECT DISTINCT customer_id, system_created_at AS registered_at FROM registrations)
JOIN sales USING (customer_id)
WHERE created_at >= registered_at AND created_at < registered_at + INTERVAL 30 DAY GROUP BY ALL
