SELECT report_month, cumulative_non_buyers FROM metrics
