WITH RECURSIVE states AS (
    SELECT c.customer_id, m.report_month,
        CASE
            WHEN coalesce(first_purchase_month > m.report_month, true) THEN 'waiting'
            WHEN first_purchase_month = m.report_month THEN 'first'
            WHEN bought_prev_month THEN 'retained'
            WHEN NOT bought_prev_month THEN 'reactivated'
            ELSE 'lapsed'
        END AS state
    FROM milestones c
    JOIN months m ON m.report_month >= least(signup_month, first_purchase_month)
    LEFT JOIN (SELECT DISTINCT customer_id, report_month, bought_prev_month FROM classified)
        USING (customer_id, report_month)
),
steps AS (
    SELECT report_month, state,
           lag(state) OVER (PARTITION BY customer_id ORDER BY report_month) AS origin
    FROM states QUALIFY report_month >= DATE '2025-04-01'
),
names AS (SELECT unnest(['waiting', 'first', 'retained', 'reactivated', 'lapsed']) AS name),
chain AS MATERIALIZED (
    SELECT a.name AS origin, b.name AS target,
           coalesce(
               (SELECT avg((state = b.name)::INT) FROM steps s WHERE s.origin = a.name),
               (a.name = b.name)::INT
           ) AS rate,
           (SELECT count(*) / 12 FROM steps s WHERE s.origin IS NULL AND state = b.name) AS intake
    FROM names a, names b
),
projected AS (
    SELECT DATE '2026-03-01' AS projected_month, name AS state,
           (SELECT count(*) FROM steps s WHERE s.state = name AND report_month = DATE '2026-03-01')
               ::DOUBLE AS customers
    FROM names
    UNION ALL
    SELECT (projected_month + INTERVAL 1 MONTH)::DATE, target, intake + sum(customers * rate)
    FROM projected JOIN chain ON origin = state
    WHERE projected_month < DATE '2028-03-01' GROUP BY projected_month, target, intake
)
SELECT * FROM projected WHERE projected_month > DATE '2026-03-01'
