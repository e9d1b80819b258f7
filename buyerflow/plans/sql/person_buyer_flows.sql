WITH known AS (
    SELECT m.report_month, min(a.report_month) = m.report_month AS is_first,
           bool_or(a.report_month = m.report_month) AS this_month,
           bool_or(a.report_month = m.report_month - INTERVAL 1 MONTH) AS last_month
    FROM months m
    JOIN (activity LEFT JOIN persons USING (customer_id)) a ON a.report_month <= m.report_month
    GROUP BY m.report_month, coalesce(person_id, customer_id)
)
SELECT report_month, count(*) FILTER (this_month) AS buyers,
       count(*) FILTER (last_month) AS prev_month_total_buyers,
       count(*) FILTER (is_first) AS first_buyers,
       count(*) FILTER (this_month AND last_month) AS retained,
       count(*) FILTER (this_month AND NOT last_month AND NOT is_first) AS reactivated,
       count(*) FILTER (last_month AND NOT this_month) AS churned,
       count(*) FILTER (NOT last_month AND NOT is_first) AS inactive_base,
       round_even(retained / nullif(prev_month_total_buyers, 0) * 100 * 100, 0) / 100
           AS retention_rate,
       round_even(reactivated / nullif(inactive_base, 0) * 100 * 100, 0) / 100 AS reactivation_rate,
       (first_buyers + reactivated) / nullif(churned, 0) AS quick_ratio
FROM months LEFT JOIN known USING (report_month) GROUP BY report_month
