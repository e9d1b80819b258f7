WITH ranked AS (
    SELECT *, row_number() OVER (month ORDER BY revenue) AS i, count(*) OVER month AS n,
           nullif(greatest(sum(revenue) OVER month, 0), 0)::DOUBLE AS positive_sales
    FROM activity SEMI JOIN months USING (report_month) WINDOW month AS (PARTITION BY report_month)
)
SELECT report_month, n AS buyers, sum(revenue) AS gross_sales,
       sum(revenue) FILTER (i = n) / positive_sales AS top_buyer_share,
       sum(revenue) FILTER (i > n - ceil(n / 100)) / positive_sales AS top_1pct_share,
       sum(revenue) FILTER (i > n - ceil(n / 10)) / positive_sales AS top_10pct_share,
       sum((2 * i - n - 1) * revenue) / (n * positive_sales) AS gini
FROM ranked GROUP BY report_month, n, positive_sales
