SELECT report_month, category,
       row_number() OVER (
           PARTITION BY report_month, category ORDER BY sum(revenue) DESC, variant_id
       )::INT AS sales_rank,
       variant_id, sum(revenue) AS revenue, count(*) AS purchases,
       count(DISTINCT customer_id) AS buyers
FROM window_sales WHERE variant_id IS NOT NULL
GROUP BY report_month, category, variant_id QUALIFY sales_rank <= 10
