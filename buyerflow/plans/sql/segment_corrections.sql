WITH settled AS (
    SELECT DISTINCT customer_id, date_trunc('month', created_at)::DATE AS report_month
    FROM txns LEFT
        JOIN winning_changes USING (txn_id) WHERE coalesce(new_status, status) = 'SUCCESS'
),
after_changes AS (
    SELECT s.customer_id, s.report_month,
        CASE
            WHEN bool_or(e.report_month = s.report_month - INTERVAL 1 MONTH)
                THEN 'existing_retained'
            WHEN min(e.report_month) < s.report_month THEN 'existing_reactivated'
            WHEN signup_month = s.report_month THEN 'new_same_month'
            WHEN signup_month = s.report_month - INTERVAL 1 MONTH THEN 'new_prev_month'
            WHEN signup_month < s.report_month THEN 'harvested_new'
            ELSE 'unknown'
        END AS new_segment
    FROM settled s JOIN settled e USING (customer_id) LEFT JOIN first_signups USING (customer_id)
    GROUP BY s.customer_id, s.report_month, signup_month
)
SELECT customer_id, report_month, old_segment, new_segment
FROM (SELECT DISTINCT customer_id, report_month, segment AS old_segment FROM classified)
FULL JOIN after_changes USING (customer_id, report_month)
WHERE old_segment IS DISTINCT FROM new_segment AND report_month IN (FROM months)
