WITH events AS (
    SELECT 'window_purchases' AS series, report_month AS month FROM window_sales
    UNION ALL
    SELECT 'window_signups',
           signup_month FROM first_signups JOIN months ON report_month = signup_month
    UNION ALL
    SELECT 'all_signups', signup_month FROM first_signups
    UNION ALL
    SELECT 'all_first_buyers', first_purchase_month FROM first_purchases
)
SELECT series, count(DISTINCT month) AS months_present, min(month) AS first_month,
       max(month) AS last_month, count(month) AS total
FROM unnest(['window_purchases', 'window_signups', 'all_signups', 'all_first_buyers']) s(series)
LEFT JOIN events USING (series) GROUP BY series
