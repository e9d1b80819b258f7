WITH counts AS (
    SELECT day::DATE AS day, p.platform, count(txn_id) AS purchases
    FROM range(DATE '2023-12-01', DATE '2026-04-01', INTERVAL 1 DAY) d(day)
    JOIN (SELECT label AS platform FROM platform_map UNION SELECT 'Other') p ON true
    LEFT JOIN sales s ON s.platform = p.platform AND created_at::DATE = day
    GROUP BY 1, 2
)
SELECT report_date, now.platform, now.purchases, avg(past.purchases) AS baseline_mean,
       stddev_samp(past.purchases) AS baseline_sd,
       (now.purchases - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM days
JOIN counts now ON now.day = report_date
JOIN counts past ON past.platform = now.platform AND past.day BETWEEN now.day - 28 AND now.day - 1
GROUP BY 1, 2, 3
