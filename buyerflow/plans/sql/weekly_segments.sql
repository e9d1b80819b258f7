WITH weekly AS (SELECT *, date_trunc('week', created_at)::DATE AS week_start FROM sales)
SELECT week_start,
       CASE
           WHEN (customer_id, week_start - 7) IN (SELECT (customer_id, week_start) FROM weekly)
               THEN 'existing_retained'
           WHEN first_purchase_at < week_start THEN 'existing_reactivated'
           WHEN date_trunc('week', signup_at) = week_start THEN 'new_same_week'
           WHEN date_trunc('week', signup_at) = week_start - 7 THEN 'new_prev_week'
           WHEN signup_at < week_start - 7 THEN 'harvested_new'
           ELSE 'unknown'
       END AS segment,
       sum(revenue) AS revenue, count(*) AS purchases, count(DISTINCT customer_id) AS buyers
FROM weekly JOIN milestones USING (customer_id)
WHERE week_start BETWEEN DATE '2024-01-01' AND DATE '2026-03-23' GROUP BY 1, 2
