SELECT report_month, cust_total AS buyers, prev_month_total_buyers,
       cust_total - cust_existing_all AS first_buyers, cust_existing_retained AS retained,
       cust_existing_reactivated AS reactivated, prev_month_total_buyers - retained AS churned,
       inactive_base, retention_rate, reactivation_rate,
       (first_buyers + reactivated) / nullif(churned, 0) AS quick_ratio
FROM metrics
