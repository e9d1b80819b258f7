SELECT report_month, COLUMNS('^cust_') FROM measures
