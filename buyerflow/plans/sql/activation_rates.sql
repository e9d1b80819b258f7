SELECT report_month, total_new_signups, cust_new_same_month, cust_new_prev_month,
       cust_harvested_new, cust_total, cumulative_non_buyers, activation_rate,
       harvesting_activation_rate, new_user_share
FROM metrics
