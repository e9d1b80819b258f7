SELECT marketplace_name FROM window_sales WHERE marketplace_name IS NOT NULL
EXCEPT
SELECT raw_name FROM platform_map
