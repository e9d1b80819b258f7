SELECT m.report_month, count(*) AS base_buyers, sum(a.revenue) AS base_revenue,
       coalesce(sum(b.revenue), 0) AS net_revenue,
       sum(least(a.revenue, coalesce(b.revenue, 0))) AS kept_revenue,
       round_even(net_revenue::DOUBLE / nullif(base_revenue, 0) * 100 * 100, 0) / 100 + 0
           AS net_retention,
       round_even(kept_revenue::DOUBLE / nullif(base_revenue, 0) * 100 * 100, 0) / 100 + 0
           AS gross_retention
FROM months m
JOIN activity a ON a.report_month = m.report_month - INTERVAL 12 MONTH
LEFT JOIN activity b ON b.customer_id = a.customer_id AND b.report_month = m.report_month
GROUP BY m.report_month
