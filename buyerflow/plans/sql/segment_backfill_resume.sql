SELECT report_month, segment, coalesce(sum(revenue), 0) AS revenue, count(txn_id) AS purchases,
       count(DISTINCT customer_id) AS buyers
FROM (
    SELECT report_month, unnest([
        'new_same_month', 'new_prev_month', 'harvested_new',
        'existing_retained', 'existing_reactivated', 'unknown'
    ]) AS segment
    FROM months
)
LEFT JOIN classified USING (report_month, segment) GROUP BY ALL
