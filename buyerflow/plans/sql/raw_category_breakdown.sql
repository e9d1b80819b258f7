SELECT report_month, transformed_category AS category_raw, sum(revenue) AS rev_category,
       count(*) AS txn_category, count(DISTINCT customer_id) AS cust_category
FROM window_sales LEFT JOIN products USING (variant_id) GROUP BY 1, 2
