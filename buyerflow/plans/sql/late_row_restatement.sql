WITH runs AS (
    SELECT report_month AS month, basis,
           if(basis = 'final', 'infinity'::TIMESTAMP, report_month + INTERVAL 1 MONTH) AS cutoff
    FROM months, unnest(['at_close', 'final']) b(basis)
),
buyers AS (
    SELECT month, basis, customer_id,
           sum(revenue) FILTER (report_month = month) AS revenue,
           count(*) FILTER (report_month = month) AS purchases,
           min(report_month) = month AS is_first,
           bool_or(report_month = month - INTERVAL 1 MONTH) AS is_retained
    FROM runs JOIN sales ON loaded_at < cutoff
    GROUP BY month, basis, customer_id HAVING purchases > 0
),
signed_up AS (
    SELECT month, basis, customer_id
    FROM runs JOIN registrations ON loaded_at < cutoff
    GROUP BY month, basis, customer_id HAVING date_trunc('month', min(system_created_at)) = month
)
SELECT month AS report_month, basis, coalesce(sum(revenue), 0) AS gross_sales,
       coalesce(sum(purchases), 0)::BIGINT AS txn_total, count(customer_id) AS cust_total,
       count(*) FILTER (is_first) AS first_buyers, count(*) FILTER (is_retained) AS retained_buyers,
       (SELECT count(*) FROM signed_up s WHERE s.month = r.month AND s.basis = r.basis) AS signups
FROM runs r LEFT JOIN buyers USING (month, basis) GROUP BY r.month, r.basis
