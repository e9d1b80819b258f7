SELECT report_month, cust_total, prev_month_total_buyers FROM metrics
