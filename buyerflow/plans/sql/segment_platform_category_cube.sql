SELECT report_month, segment, platform, category, sum(revenue) AS revenue, count(*) AS purchases,
       count(DISTINCT customer_id) AS buyers
FROM classified SEMI JOIN months USING (report_month)
GROUP BY report_month, CUBE (segment, platform, category)
