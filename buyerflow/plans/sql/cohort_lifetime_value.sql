WITH entries AS (
    SELECT DISTINCT customer_id, report_month AS cohort_month, segment AS entry_segment
    FROM classified SEMI JOIN months USING (report_month) WHERE report_month = first_purchase_month
)
SELECT cohort_month, entry_segment,
       date_diff('month', cohort_month, m.report_month)::INT AS months_since,
       count(DISTINCT customer_id) AS cohort_size,
       sum(if(a.report_month = m.report_month, a.revenue, 0)) AS revenue,
       sum(a.revenue) AS cum_revenue,
       cum_revenue::DOUBLE / cohort_size AS value_per_customer
FROM entries JOIN activity a USING (customer_id) JOIN months m ON a.report_month <= m.report_month
GROUP BY 1, 2, 3
