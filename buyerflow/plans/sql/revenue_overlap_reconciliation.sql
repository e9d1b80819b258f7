SELECT report_month, gross_sales, rev_new_all, rev_existing_all,
       sum(if(first_purchase_month = report_month - INTERVAL 1 MONTH, revenue, 0))
           AS rev_counted_twice,
       sum(if(segment_group = 'new', revenue, 0)) AS rev_new_segments,
       sum(if(segment = 'unknown', revenue, 0)) AS rev_unknown
FROM measures LEFT JOIN classified USING (report_month) GROUP BY ALL
