SELECT report_month, prev_month_non_buyers_from_signups FROM pools
