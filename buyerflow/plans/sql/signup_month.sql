SELECT customer_id, signup_month FROM first_signups
