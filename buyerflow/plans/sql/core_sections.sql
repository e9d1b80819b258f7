SELECT position::INT AS row_order, metric, report_month, value FROM report_cells WHERE section <= 4
