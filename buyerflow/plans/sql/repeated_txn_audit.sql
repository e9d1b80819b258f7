SELECT report_month, count(*) AS txn_total, sum(revenue) AS gross_sales,
       count(*) FILTER (copy = 2) AS repeated_txns, count(*) FILTER (copy > 1) AS surplus_rows,
       sum(if(copy > 1, revenue, 0)) AS surplus_revenue
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY txn_id, customer_id, created_at, total_price, fees, donation_amount,
                     marketplace_name, variant_id
    ) AS copy
    FROM window_sales
)
GROUP BY report_month
