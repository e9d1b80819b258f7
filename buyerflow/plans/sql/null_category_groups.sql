SELECT count(DISTINCT report_month) AS months FROM window_sales WHERE category_raw IS NULL
