SELECT report_month, label AS platform,
       max(share) FILTER (section = 5) AS revenue_pct,
       max(share) FILTER (section = 6) AS purchases_pct,
       max(share) FILTER (section = 7) AS buyers_pct
FROM (
    SELECT *, round_even(value / nullif(whole, 0) * 100 * 100, 0) / 100 + 0 AS share
    FROM figures WHERE section BETWEEN 5 AND 7 AND place > 0
)
GROUP BY ALL
