SELECT customer_id, signup_at, first_purchase_at, max(created_at) AS last_purchase_at,
       count(txn_id) AS purchases, coalesce(sum(revenue), 0) AS revenue
FROM milestones LEFT JOIN sales USING (customer_id) GROUP BY ALL
