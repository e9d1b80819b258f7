WITH counts AS (
    SELECT report_month, cust_new_same_month, cust_new_prev_month, cumulative_non_buyers,
           (SELECT count(*) FROM registrations
            WHERE date_trunc('month', system_created_at) = m.report_month) AS signups,
           (SELECT count(*) FROM milestones
            WHERE first_purchase_month = m.report_month
              AND coalesce(signup_month < m.report_month - INTERVAL 1 MONTH, true)) AS harvested,
           (SELECT count(DISTINCT customer_id) FROM classified c
            WHERE c.report_month = m.report_month AND bought_prev_month AND customer_id <> '')
               AS retained,
           (SELECT count(*) FROM milestones
            WHERE signup_month = m.report_month - INTERVAL 1 MONTH
              AND first_purchase_month >= m.report_month) AS non_buyers,
           EXISTS (
               FROM milestones
               WHERE greatest(signup_month, first_purchase_month)
                   >= m.report_month - INTERVAL 1 MONTH
           ) AS pool_known
    FROM metrics m WHERE txn_total > 0
)
SELECT report_month, signups AS total_new_signups,
       if(
           previous = 0 AND signups > 0,
           'inf'::DOUBLE,
           round_even((signups - previous) / nullif(previous, 0) * 100 * 100, 0) / 100 + 0
       ) AS total_new_signups_mom,
       harvested AS cust_harvested_new,
       retained AS cust_existing_retained,
       non_buyers AS prev_month_non_buyers_from_signups,
       round_even(cust_new_same_month / nullif(signups, 0) * 100 * 100, 0) / 100 AS activation_rate,
       round_even(
           (cust_new_prev_month + harvested)
               / if(pool_known, nullif(cumulative_non_buyers, 0), NULL) * 100 * 100,
           0
       ) / 100 + 0 AS harvesting_activation_rate
FROM (SELECT *, lag(signups) OVER (ORDER BY report_month) AS previous FROM counts)
