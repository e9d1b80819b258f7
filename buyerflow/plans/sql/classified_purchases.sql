SELECT txn_id, customer_id, report_month, amount, first_purchase_month, signup_month,
       bought_prev_month, segment, segment_group
FROM classified SEMI JOIN months USING (report_month)
