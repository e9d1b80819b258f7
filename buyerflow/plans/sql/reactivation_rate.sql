SELECT report_month, cust_existing_reactivated AS customers, inactive_base AS base,
       reactivation_rate
FROM metrics
