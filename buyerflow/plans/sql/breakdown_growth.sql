SELECT report_month, label AS platform,
       max(growth) FILTER (section = 5) AS revenue_mom,
       max(growth) FILTER (section = 6) AS purchases_mom,
       max(growth) FILTER (section = 7) AS buyers_mom
FROM (
    SELECT *, lag(value) OVER (PARTITION BY section, place ORDER BY report_month) AS previous,
           round_even((value - previous) / abs(nullif(previous, 0)) * 100 * 100, 0) / 100 + 0
               AS growth
    FROM figures WHERE section BETWEEN 5 AND 7 AND place > 0
)
GROUP BY ALL
