-- The terms that the SQL definitions of the jobs have in common.
WITH RECURSIVE
months AS (
    SELECT range::DATE AS report_month
    FROM range(DATE '2024-01-01', DATE '2026-04-01', INTERVAL 1 MONTH)
),
days AS (
    SELECT range::DATE AS report_date
    FROM range(DATE '2024-01-01', DATE '2026-04-01', INTERVAL 1 DAY)
),
variants AS (
    SELECT variant_id, min(transformed_category) AS category_raw, count(*) AS listings
    FROM products GROUP BY variant_id
),
labelled_txns AS (
    SELECT t.*,
           date_trunc('month', created_at)::DATE AS report_month,
           (total_price::DECIMAL(38, 2) + coalesce(fees, 0) + coalesce(donation_amount, 0))
               AS amount,
           v.category_raw,
           v.listings,
           p.label AS platform_label,
           c.label AS category_label,
           coalesce(p.label, 'Other') AS platform,
           coalesce(c.label, 'Other') AS category
    FROM txns t
    LEFT JOIN variants v ON v.variant_id = t.variant_id
    LEFT JOIN platform_map p ON p.raw_name = t.marketplace_name
    LEFT JOIN category_map c ON c.raw_name = v.category_raw
),
sales AS (SELECT *, coalesce(amount, 0) AS revenue FROM labelled_txns WHERE status = 'SUCCESS'),
window_sales AS (SELECT * FROM sales SEMI JOIN months USING (report_month)),
first_signups AS (
    SELECT customer_id, min(system_created_at) AS signup_at,
           date_trunc('month', signup_at)::DATE AS signup_month
    FROM registrations GROUP BY customer_id
),
first_purchases AS (
    SELECT customer_id, min(created_at) AS first_purchase_at,
           min(report_month) AS first_purchase_month
    FROM sales GROUP BY customer_id
),
milestones AS (SELECT * FROM first_signups FULL JOIN first_purchases USING (customer_id)),
activity AS (
    SELECT customer_id, report_month, count(*) AS purchases, sum(revenue) AS revenue
    FROM sales GROUP BY ALL
),
enriched AS (
    SELECT s.*, first_purchase_month, signup_month,
           EXISTS (
               FROM activity a
               WHERE a.customer_id = s.customer_id
                 AND a.report_month = s.report_month - INTERVAL 1 MONTH
           ) AS bought_prev_month
    FROM sales s JOIN milestones USING (customer_id)
),
classified AS (
    SELECT *,
           CASE
               WHEN first_purchase_month < report_month
                   THEN if(bought_prev_month, 'existing_retained', 'existing_reactivated')
               WHEN signup_month = report_month THEN 'new_same_month'
               WHEN signup_month = report_month - INTERVAL 1 MONTH THEN 'new_prev_month'
               WHEN signup_month < report_month - INTERVAL 1 MONTH THEN 'harvested_new'
               ELSE 'unknown'
           END AS segment,
           CASE
               WHEN segment = 'unknown' THEN 'unknown'
               WHEN segment LIKE 'existing%' THEN 'existing'
               ELSE 'new'
           END AS segment_group
    FROM enriched
),
winning_changes AS (
    SELECT * FROM txn_status_changes
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY changed_at DESC, change_id DESC) = 1
),
tokens AS (
    SELECT customer_id, 'phone ' || phone_hash AS token FROM registrations WHERE phone_hash <> ''
    UNION
    SELECT customer_id, 'device ' || device_id FROM registrations WHERE device_id <> ''
),
neighbours AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM tokens a JOIN tokens b USING (token)
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM first_signups
    UNION
    SELECT other, reached FROM reach JOIN neighbours ON one = customer_id AND reached < other
),
persons AS (SELECT customer_id, min(reached) AS person_id FROM reach GROUP BY customer_id),

-- Every measure of the report, one row per month of the window.
measures AS (
    SELECT m.report_month,
        coalesce(sum(revenue), 0) AS gross_sales,
        sum(if(segment = 'new_same_month', revenue, 0)) AS rev_new_same_month,
        sum(if(segment IN ('new_prev_month', 'harvested_new'), revenue, 0)) AS rev_new_prev_month,
        sum(if(first_purchase_month >= m.report_month - INTERVAL 1 MONTH, revenue, 0))
            AS rev_new_all,
        sum(if(segment = 'existing_retained', revenue, 0)) AS rev_existing_retained,
        sum(if(segment = 'existing_reactivated', revenue, 0)) AS rev_existing_reactivated,
        sum(if(segment_group = 'existing', revenue, 0)) AS rev_existing_all,
        count(txn_id) AS txn_total,
        count(*) FILTER (segment = 'new_same_month') AS txn_new_same_month,
        count(*) FILTER (segment = 'new_prev_month') AS txn_new_prev_month,
        count(*) FILTER (segment = 'harvested_new') AS txn_harvested_new,
        count(*) FILTER (segment_group = 'new') AS txn_new_all,
        count(*) FILTER (segment = 'existing_retained') AS txn_existing_retained,
        count(*) FILTER (segment = 'existing_reactivated') AS txn_existing_reactivated,
        count(*) FILTER (segment_group = 'existing') AS txn_existing_all,
        count(DISTINCT customer_id) FILTER (segment = 'new_same_month') AS cust_new_same_month,
        count(DISTINCT customer_id) FILTER (segment = 'new_prev_month') AS cust_new_prev_month,
        count(DISTINCT customer_id) FILTER (segment = 'harvested_new') AS cust_harvested_new,
        count(DISTINCT customer_id) FILTER (segment_group = 'new') AS cust_new_all,
        count(DISTINCT customer_id) FILTER (segment = 'existing_retained')
            AS cust_existing_retained,
        count(DISTINCT customer_id) FILTER (segment = 'existing_reactivated')
            AS cust_existing_reactivated,
        count(DISTINCT customer_id) FILTER (segment_group = 'existing') AS cust_existing_all,
        count(DISTINCT customer_id) AS cust_total
    FROM months m LEFT JOIN classified USING (report_month) GROUP BY m.report_month
),
pools AS (
    SELECT m.report_month,
        (SELECT count(*) FROM activity a WHERE a.report_month = m.report_month - INTERVAL 1 MONTH)
            AS prev_month_total_buyers,
        (SELECT count(*) FROM milestones
         WHERE signup_month = m.report_month - INTERVAL 1 MONTH
           AND coalesce(first_purchase_month >= m.report_month, true))
            AS prev_month_non_buyers_from_signups,
        (SELECT count(*) FROM milestones WHERE signup_month = m.report_month) AS total_new_signups,
        (SELECT count(*) FROM milestones WHERE signup_month < m.report_month)
            AS cum_signups_prev_month,
        (SELECT count(*) FROM milestones WHERE first_purchase_month < m.report_month)
            AS cum_buyers_prev_month
    FROM months m
),
metrics AS (
    SELECT *,
        cum_signups_prev_month - cum_buyers_prev_month AS cumulative_non_buyers,
        cum_buyers_prev_month - prev_month_total_buyers AS inactive_base,
        round_even(cust_new_same_month / nullif(total_new_signups, 0) * 100 * 100, 0) / 100 + 0
            AS activation_rate,
        round_even(
            (cust_new_prev_month + cust_harvested_new)
                / nullif(cumulative_non_buyers, 0) * 100 * 100,
            0
        ) / 100 + 0 AS harvesting_activation_rate,
        round_even(cust_new_all / nullif(cust_total, 0) * 100 * 100, 0) / 100 AS new_user_share,
        round_even(cust_existing_retained / nullif(prev_month_total_buyers, 0) * 100 * 100, 0) / 100
            AS retention_rate,
        round_even(cust_existing_reactivated / nullif(inactive_base, 0) * 100 * 100, 0) / 100
            AS reactivation_rate
    FROM measures JOIN pools USING (report_month)
),
base_values AS (
    FROM (SELECT report_month, COLUMNS(* EXCLUDE report_month)::DOUBLE FROM metrics)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE report_month)))
),
metric_values AS (
    SELECT report_month, name, value FROM base_values
    UNION ALL
    SELECT n.report_month, unit.name || n.name[4:],
           round_even(n.value / nullif(d.value, 0) * unit.scale, 0) / unit.scale + 0
    FROM (VALUES ('tpc', 'txn', 10), ('rpu', 'rev', 1)) unit(name, numerator, scale)
    JOIN base_values n ON n.name[:3] = unit.numerator
    JOIN base_values d ON d.report_month = n.report_month AND d.name = 'cust' || n.name[4:]
),

-- The report: `lines` is 1 for a bare figure, 2 with growth, and 3 with growth and share.
core_layout(section, place, label, name, lines) AS (VALUES
    (1, 0, 'Global Calculations', NULL, 1),
    (1, 1, 'Gross Sales (IQD)', 'gross_sales', 2),
    (1, 2, 'Revenue from New Customers', 'rev_new_all', 3),
    (1, 3, 'Revenue from Existing Customers', 'rev_existing_all', 3),
    (1, 4, 'Revenue from New Customers Same Month', 'rev_new_same_month', 3),
    (1, 5, 'Revenue from New Customers Prev Month', 'rev_new_prev_month', 3),
    (1, 6, 'Revenue from Existing Retained Customers', 'rev_existing_retained', 3),
    (1, 7, 'Revenue from Existing Reactivated Customers', 'rev_existing_reactivated', 3),
    (2, 0, 'Users', NULL, 1),
    (2, 1, 'Total New Signups', 'total_new_signups', 2),
    (2, 2, 'Total New Customers Same Month', 'cust_new_same_month', 3),
    (2, 3, 'Total New Customers Prev Month', 'cust_new_prev_month', 3),
    (2, 4, 'Activation Rate', 'activation_rate', 1),
    (2, 5, 'Harvesting Activation Rate', 'harvesting_activation_rate', 1),
    (2, 6, 'New User Share', 'new_user_share', 1),
    (2, 7, 'Total Existing Customers', 'cust_existing_all', 3),
    (2, 8, 'Total Existing Retained Customers', 'cust_existing_retained', 3),
    (2, 9, 'Total Existing Reactivated Customers', 'cust_existing_reactivated', 3),
    (2, 10, 'Retention Rate', 'retention_rate', 1),
    (2, 11, 'Reactivation Rate', 'reactivation_rate', 1),
    (3, 0, 'Transactions', NULL, 1),
    (3, 1, 'Total Transactions', 'txn_total', 2),
    (3, 2, 'Total Transactions New Customers', 'txn_new_all', 3),
    (3, 3, 'Total Transactions New Customers Same Month', 'txn_new_same_month', 3),
    (3, 4, 'Total Transactions New Customers Prev Month', 'txn_new_prev_month', 3),
    (3, 5, 'Total Transactions Harvested New Customers', 'txn_harvested_new', 3),
    (3, 6, 'Total Transactions Existing Customers', 'txn_existing_all', 3),
    (3, 7, 'Total Transactions Existing Retained', 'txn_existing_retained', 3),
    (3, 8, 'Total Transactions Existing Reactivated', 'txn_existing_reactivated', 3),
    (4, 0, 'Unit Metrics', NULL, 1),
    (4, 1, 'TPC New Customers Blended', 'tpc_new_all', 1),
    (4, 2, 'TPC New Customers Same Month', 'tpc_new_same_month', 1),
    (4, 3, 'TPC New Customers Prev Month', 'tpc_new_prev_month', 1),
    (4, 4, 'TPC Existing Customers Blended', 'tpc_existing_all', 1),
    (4, 5, 'TPC Existing Retained Customers', 'tpc_existing_retained', 1),
    (4, 6, 'TPC Existing Reactivated Customers', 'tpc_existing_reactivated', 1),
    (4, 7, 'RPU New Customers Blended', 'rpu_new_all', 1),
    (4, 8, 'RPU New Customers Same Month', 'rpu_new_same_month', 1),
    (4, 9, 'RPU New Customers Prev Month', 'rpu_new_prev_month', 1),
    (4, 10, 'RPU Existing Customers Blended', 'rpu_existing_all', 1),
    (4, 11, 'RPU Existing Retained Customers', 'rpu_existing_retained', 1),
    (4, 12, 'RPU Existing Reactivated Customers', 'rpu_existing_reactivated', 1)
),
report_labels AS (
    SELECT dimension, label,
           row_number() OVER (PARTITION BY dimension ORDER BY min(map_order), label) AS label_order
    FROM (
        SELECT 'Platform' AS dimension, * FROM platform_map
        UNION ALL
        SELECT 'Category', * FROM category_map
    )
    GROUP BY dimension, label
),
label_measures AS (
    SELECT dimension, label, report_month,
           [sum(revenue)::DOUBLE, count(*), count(DISTINCT customer_id)] AS by_block
    FROM (
        SELECT 'Platform' AS dimension, platform_label AS label, * FROM window_sales
        UNION ALL
        SELECT 'Category', category_label, * FROM window_sales
    )
    GROUP BY dimension, label, report_month
),
label_blocks AS (
    SELECT base + block AS section, dimension, block,
           dimension || ' Breakdown - ' || title AS heading
    FROM (VALUES (4, 'Platform'), (7, 'Category')) d(base, dimension),
         (VALUES (1, 'Revenue'), (2, 'Transactions'), (3, 'Users')) b(block, title)
),
figures AS (
    SELECT section, place, label, lines, m.report_month, v.value,
           [gross_sales::DOUBLE, cust_total, txn_total][section] AS whole
    FROM core_layout l JOIN measures m ON true
    LEFT JOIN metric_values v ON v.name = l.name AND v.report_month = m.report_month
    UNION ALL
    SELECT section, 0, heading, 1, report_month, NULL, NULL FROM label_blocks, months
    UNION ALL
    SELECT section, label_order, label, 3, report_month, by_block[block],
           [gross_sales::DOUBLE, txn_total, cust_total][block]
    FROM label_blocks JOIN report_labels USING (dimension) JOIN measures ON true
    LEFT JOIN label_measures USING (dimension, label, report_month)
),
report_cells AS (
    SELECT section,
           dense_rank() OVER (ORDER BY section, place, line) AS position,
           [label, '  Growth', '  %share'][line] AS metric,
           report_month,
           [
               value,
               round_even((value - previous) / abs(nullif(previous, 0)) * 100 * 100, 0) / 100 + 0,
               round_even(value / nullif(whole, 0) * 100 * 100, 0) / 100 + 0
           ][line] AS value
    FROM (
        SELECT *, lag(value) OVER (PARTITION BY section, place ORDER BY report_month) AS previous
        FROM figures
    )
    JOIN range(1, 4) r(line) ON line <= lines
)
