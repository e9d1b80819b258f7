SELECT report_month, sum(revenue) AS gross_sales, count(*) AS txn_total,
       count(DISTINCT customer_id) AS cust_total
FROM sales GROUP BY report_month
