WITH runs AS (
    SELECT customer_id, min(report_month) AS start_month, max(report_month) AS end_month,
           count(*)::INT AS streak_months, sum(purchases)::BIGINT AS purchases,
           sum(revenue) AS revenue
    FROM (
        SELECT *, year(report_month) * 12 + month(report_month)
                  - row_number() OVER (PARTITION BY customer_id ORDER BY report_month) AS island
        FROM activity WHERE report_month < DATE '2026-04-01'
    )
    GROUP BY customer_id, island
)
SELECT customer_id, row_number() OVER w::INT AS streak_number, start_month, end_month,
       streak_months,
       (date_diff('month', lag(end_month) OVER w, start_month) - 1)::INT AS gap_before,
       purchases, revenue, end_month = DATE '2026-03-01' AS ongoing
FROM runs WINDOW w AS (PARTITION BY customer_id ORDER BY start_month)
