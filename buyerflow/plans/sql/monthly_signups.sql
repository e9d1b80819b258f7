SELECT report_month AS signup_month, total_new_signups,
       (SELECT count(*) FROM registrations
        WHERE date_trunc('month', system_created_at) = report_month) AS registration_rows,
       round_even((total_new_signups - previous) / nullif(previous, 0) * 100 * 100, 0) / 100 + 0
           AS total_new_signups_mom
FROM (SELECT *, lag(total_new_signups) OVER (ORDER BY report_month) AS previous FROM pools)
