SELECT measures.*, prev_month_total_buyers, prev_month_non_buyers_from_signups
FROM measures JOIN pools USING (report_month)
