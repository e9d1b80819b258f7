WITH past_buyers AS (
    SELECT m.report_month, customer_id,
           (date_diff('month', max(a.report_month), m.report_month) - 1)::INT AS months_idle
    FROM months m JOIN activity a ON a.report_month < m.report_month
    GROUP BY m.report_month, customer_id
)
SELECT report_month, months_idle, count(*) AS inactive_base, count(purchases) AS reactivated,
       round_even(reactivated / inactive_base * 100 * 100, 0) / 100 AS reactivation_rate
FROM past_buyers LEFT JOIN activity USING (report_month, customer_id)
WHERE months_idle >= 1 GROUP BY report_month, months_idle
