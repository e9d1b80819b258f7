SELECT dense_rank() OVER (ORDER BY position)::INT AS row_order, metric, report_month, value
FROM report_cells WHERE section = 1
