SELECT category_raw FROM window_sales WHERE category_raw IS NOT NULL
EXCEPT
SELECT raw_name FROM category_map
