SELECT 'signup' AS milestone, signup_month AS report_month, count(*) AS customers
FROM first_signups GROUP BY 2
UNION ALL
SELECT 'first_buyer', first_purchase_month, count(*) FROM first_purchases GROUP BY 2
