SELECT txn_id, customer_id, created_at, variant_id, report_month,
       strftime(report_month, '%Y-%m') AS month_key, strftime(report_month, '%b-%y') AS month_label,
       amount, platform, category
FROM window_sales
