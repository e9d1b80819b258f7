SELECT a.customer_id, a.report_month, segment, a.purchases, a.revenue,
       max(e.report_month) FILTER (e.report_month < a.report_month) AS previous_active_month,
       sum(e.revenue) AS lifetime_revenue
FROM activity a
JOIN (SELECT DISTINCT customer_id, report_month, segment FROM classified)
    USING (customer_id, report_month)
JOIN activity e ON e.customer_id = a.customer_id AND e.report_month <= a.report_month
GROUP BY ALL
