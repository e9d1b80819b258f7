SELECT m.report_month, label AS platform, sum(revenue) AS revenue,
       nullif(count(txn_id), 0) AS purchases, nullif(count(DISTINCT customer_id), 0) AS buyers,
       gross_sales, txn_total, cust_total
FROM measures m
JOIN report_labels ON dimension = 'Platform'
LEFT JOIN sales s ON s.report_month = m.report_month AND platform_label = label
GROUP BY ALL
