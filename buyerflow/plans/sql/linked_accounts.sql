SELECT customer_id, person_id, count(*) OVER person AS accounts, first_purchase_month,
       min(first_purchase_month) OVER person AS person_first_purchase_month
FROM persons LEFT JOIN first_purchases USING (customer_id)
WINDOW person AS (PARTITION BY person_id)
