SELECT report_month, if(report_month < DATE '2024-04-01', 'first', 'last') AS side, gross_sales,
       round_even((gross_sales::DOUBLE - previous) / abs(nullif(previous, 0)) * 100 * 100, 0)
           / 100 + 0 AS gross_sales_mom
FROM (SELECT *, lag(gross_sales::DOUBLE) OVER (ORDER BY report_month) AS previous FROM measures)
WHERE report_month < DATE '2024-04-01' OR report_month >= DATE '2026-01-01'
