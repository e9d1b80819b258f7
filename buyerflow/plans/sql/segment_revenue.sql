SELECT report_month, gross_sales, COLUMNS('^rev_') FROM measures
