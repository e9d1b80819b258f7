WITH cohorts AS (
    SELECT signup_month, count(*) AS signups, count(*) FILTER (hours < 0) AS bought_before,
           count(*) FILTER (hours >= 0) AS converted,
           list(hours ORDER BY hours) FILTER (hours >= 0) AS waits
    FROM (
        SELECT signup_month,
               if(
                   first_purchase_at < DATE '2026-04-01',
                   (epoch_us(first_purchase_at) - epoch_us(signup_at)) / 1e6 / 3600,
                   NULL
               ) AS hours
        FROM milestones JOIN months ON report_month = signup_month
    )
    GROUP BY signup_month
)
SELECT * EXCLUDE waits, waits[ceil(0.5 * converted)::INT] AS median_hours,
       waits[ceil(0.9 * converted)::INT] AS p90_hours
FROM cohorts
