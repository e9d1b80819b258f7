SELECT report_month, platform, category, sum(revenue) AS revenue, count(*) AS purchases
FROM window_sales GROUP BY ALL
