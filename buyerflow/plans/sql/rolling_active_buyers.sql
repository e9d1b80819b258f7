SELECT report_date,
       count(DISTINCT customer_id) FILTER (day = report_date) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (day > report_date - 7) AS buyers_7d,
       count(DISTINCT customer_id) AS buyers_30d,
       buyers_1d / nullif(buyers_30d, 0) AS stickiness
FROM days LEFT JOIN (SELECT DISTINCT customer_id, created_at::DATE AS day FROM sales)
    ON day <= report_date AND day > report_date - 30
GROUP BY report_date
