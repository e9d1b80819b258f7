SELECT customer_id, first_purchase_month FROM first_purchases
