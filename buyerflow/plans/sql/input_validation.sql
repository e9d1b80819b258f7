WITH txn_rules AS (
    SELECT 'txns' AS source_table, count(*) AS checked_rows,
           count(*) FILTER (trim(customer_id, ' ') = '') AS empty_customer,
           count(*) FILTER (status IS NULL) AS null_status,
           count(*) FILTER (
               status <> 'SUCCESS' AND translate(trim(status, ' '), 'suce', 'SUCE') = 'SUCCESS'
           ) AS success_lookalike,
           count(*) FILTER (total_price IS NULL) AS null_price,
           count(*) FILTER (total_price < 0 OR fees < 0 OR donation_amount < 0) AS negative_money,
           count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM registrations))
               AS unregistered_customer,
           count(variant_id) FILTER (variant_id NOT IN (SELECT variant_id FROM products))
               AS unlisted_variant,
           count(*) - count(DISTINCT txn_id) AS repeated_key
    FROM txns
),
registration_rules AS (
    SELECT 'registrations' AS source_table, count(*) AS checked_rows,
           count(*) FILTER (trim(customer_id, ' ') = '') AS empty_customer,
           count(*) FILTER (system_created_at < DATE '1970-01-02') AS placeholder_date,
           count(*) - count(DISTINCT customer_id) AS repeated_key
    FROM registrations
),
product_rules AS (
    SELECT 'products' AS source_table, count(*) AS checked_rows,
           count(*) FILTER (transformed_category IS NULL) AS null_category,
           count(*) - count(DISTINCT variant_id) AS repeated_key
    FROM products
)
SELECT source_table, rule, checked_rows, bad_rows
FROM (FROM txn_rules UNION ALL BY NAME FROM registration_rules UNION ALL BY NAME FROM product_rules)
UNPIVOT (bad_rows FOR rule IN (COLUMNS(* EXCLUDE (source_table, checked_rows))))
