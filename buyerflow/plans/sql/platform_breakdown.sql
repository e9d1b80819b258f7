SELECT report_month, platform, sum(revenue) AS rev_platform, count(*) AS txn_platform,
       count(DISTINCT customer_id) AS cust_platform
FROM window_sales GROUP BY ALL
