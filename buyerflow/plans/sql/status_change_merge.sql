SELECT txn_id, customer_id, created_at, coalesce(new_status, status) AS status, total_price,
       changed_at
FROM txns LEFT JOIN winning_changes USING (txn_id)
