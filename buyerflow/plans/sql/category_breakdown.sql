SELECT report_month, category, sum(revenue) AS rev_category, count(*) AS txn_category,
       count(DISTINCT customer_id) AS cust_category
FROM window_sales GROUP BY ALL
