SELECT DISTINCT customer_id, report_month, first_purchase_month, signup_month, bought_prev_month,
       segment
FROM classified
