WITH states AS (SELECT DISTINCT customer_id, report_month, segment FROM classified),
steps AS (
    SELECT m.report_month,
           coalesce(a.segment, if(first_purchase_month = m.report_month, 'not_yet', 'inactive'))
               AS from_state,
           coalesce(b.segment, 'inactive') AS to_state,
           count(*) AS customers
    FROM months m
    JOIN first_purchases f ON first_purchase_month <= m.report_month
    LEFT JOIN states a
        ON a.customer_id = f.customer_id AND a.report_month = m.report_month - INTERVAL 1 MONTH
    LEFT JOIN states b ON b.customer_id = f.customer_id AND b.report_month = m.report_month
    GROUP BY ALL
)
SELECT *,
       customers / sum(customers) OVER (PARTITION BY report_month, from_state) AS share FROM steps
