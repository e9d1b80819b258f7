SELECT report_month,
       (SELECT count(*) FROM milestones WHERE signup_month = report_month) AS signups,
       (SELECT count(*) FROM milestones WHERE first_purchase_month = report_month) AS first_buyers
FROM (
    SELECT unnest(generate_series(
        min(least(signup_month, first_purchase_month)),
        max(greatest(signup_month, first_purchase_month)),
        INTERVAL 1 MONTH
    ))::DATE AS report_month
    FROM milestones
)
