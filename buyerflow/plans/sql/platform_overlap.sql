SELECT report_month, platform_set, count(DISTINCT customer_id) AS buyers, count(*) AS purchases,
       sum(revenue) AS revenue
FROM window_sales
JOIN (
    SELECT customer_id, report_month,
           string_agg(DISTINCT platform, '|' ORDER BY platform) AS platform_set
    FROM window_sales GROUP BY ALL
) USING (customer_id, report_month)
GROUP BY ALL
