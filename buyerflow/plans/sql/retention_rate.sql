SELECT report_month, cust_existing_retained AS customers, prev_month_total_buyers AS base,
       retention_rate
FROM metrics
