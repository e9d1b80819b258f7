SELECT first_purchase_month AS report_month, count(*) AS customers FROM first_purchases GROUP BY 1
