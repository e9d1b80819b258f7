SELECT report_month, gross_sales, txn_total, cust_total, total_new_signups FROM metrics
