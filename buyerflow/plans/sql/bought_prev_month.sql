SELECT DISTINCT customer_id, report_month, bought_prev_month FROM enriched
