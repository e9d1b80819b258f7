SELECT report_month, cust_new_all AS customers, cust_total AS base, new_user_share FROM metrics
