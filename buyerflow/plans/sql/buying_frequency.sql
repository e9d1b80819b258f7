SELECT report_month, buying_days, count(*) AS buyers, sum(spent) AS revenue,
       round_even(buyers / cust_total * 100 * 100, 0) / 100 AS buyers_pct,
       round_even(revenue::DOUBLE / nullif(gross_sales, 0) * 100 * 100, 0) / 100 + 0 AS revenue_pct
FROM (
    SELECT report_month, count(DISTINCT created_at::DATE)::INT AS buying_days, sum(revenue) AS spent
    FROM sales GROUP BY customer_id, report_month
)
JOIN measures USING (report_month) GROUP BY report_month, buying_days, cust_total, gross_sales
