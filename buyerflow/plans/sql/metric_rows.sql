SELECT report_month, name AS metric, value FROM metric_values SEMI JOIN core_layout USING (name)
