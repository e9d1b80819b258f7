SELECT report_month,
       (SELECT count(*) FROM milestones WHERE signup_month = report_month) AS signups,
       (SELECT count(*) FROM milestones WHERE first_purchase_month = report_month) AS first_buyers
FROM (
    SELECT signup_month AS report_month FROM first_signups
    UNION
    SELECT first_purchase_month FROM first_purchases
)
