SELECT customer_id, report_month, segment, count(*) AS purchases FROM classified GROUP BY ALL
