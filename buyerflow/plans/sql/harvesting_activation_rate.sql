SELECT report_month, cust_new_prev_month + cust_harvested_new AS customers,
       cumulative_non_buyers AS base, harvesting_activation_rate
FROM metrics
