SELECT customer_id, if(last_purchase_at IS NULL, 'never_bought', 'lapsed') AS pool, signup_at,
       last_purchase_at,
       date_diff('month', coalesce(last_purchase_at, signup_at), DATE '2026-03-01')::INT
           AS months_idle,
       coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue
FROM (FROM first_signups WHERE signup_at < DATE '2026-04-01')
FULL JOIN (
    SELECT customer_id, max(created_at) AS last_purchase_at, count(*) AS purchases,
           sum(revenue) AS revenue
    FROM sales WHERE created_at < DATE '2026-04-01' GROUP BY customer_id
) USING (customer_id)
WHERE coalesce(last_purchase_at < DATE '2026-03-01', true)
