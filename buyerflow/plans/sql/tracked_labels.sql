SELECT report_month, category, sum(revenue) AS revenue, count(*) AS purchases,
       count(DISTINCT customer_id) AS buyers, label_order::INT AS label_order
FROM window_sales JOIN report_labels ON dimension = 'Category' AND label = category GROUP BY ALL
