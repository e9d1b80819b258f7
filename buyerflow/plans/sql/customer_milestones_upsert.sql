SELECT customer_id, signup_at, first_purchase_at, signup_month, first_purchase_month FROM milestones
