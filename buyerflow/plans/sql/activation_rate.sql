SELECT report_month, cust_new_same_month AS customers, total_new_signups AS base, activation_rate
FROM metrics
