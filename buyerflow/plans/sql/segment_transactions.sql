SELECT report_month, COLUMNS('^txn_') FROM measures
