SELECT report_month, cum_signups_prev_month, cum_buyers_prev_month FROM pools
