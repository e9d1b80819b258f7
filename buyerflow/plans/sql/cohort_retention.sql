WITH members AS (
    SELECT first_purchase_month AS cohort_month, f.customer_id,
           date_diff('month', first_purchase_month, m.report_month)::INT AS months_since,
           bool_or(a.report_month = m.report_month) AS active, count(*) AS active_months
    FROM first_purchases f
    JOIN months m ON m.report_month >= first_purchase_month
    JOIN activity a ON a.customer_id = f.customer_id AND a.report_month <= m.report_month
    WHERE first_purchase_month >= DATE '2024-01-01' GROUP BY ALL
)
SELECT cohort_month, months_since, count(*) AS cohort_size,
       count(*) FILTER (active) AS active_buyers,
       count(*) FILTER (active_months = months_since + 1) AS unbroken_buyers,
       active_buyers / cohort_size AS retention
FROM members GROUP BY cohort_month, months_since
