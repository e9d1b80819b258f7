WITH durations AS (
    SELECT date_trunc('quarter', first_purchase_at)::DATE AS cohort_quarter,
           min(created_at::DATE) FILTER (created_at::DATE > first_purchase_at::DATE) AS next_day,
           (coalesce(next_day, DATE '2026-03-31') - first_purchase_at::DATE)::INT AS duration
    FROM first_purchases JOIN window_sales USING (customer_id)
    WHERE first_purchase_at >= DATE '2024-01-01' GROUP BY customer_id, first_purchase_at
),
steps AS (
    SELECT cohort_quarter, days_since, count(*) FILTER (duration >= days_since) AS at_risk,
           count(next_day) FILTER (duration = days_since) AS returned
    FROM (
        SELECT DISTINCT cohort_quarter, duration AS days_since
        FROM durations WHERE next_day IS NOT NULL
    )
    JOIN durations USING (cohort_quarter) GROUP BY ALL
)
SELECT *,
       product(1 - returned / at_risk) OVER (PARTITION BY cohort_quarter ORDER BY days_since)
           AS survival
FROM steps
