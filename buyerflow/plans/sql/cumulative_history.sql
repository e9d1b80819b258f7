SELECT history_month,
       (SELECT count(*) FROM milestones WHERE signup_month = history_month) AS signups,
       (SELECT count(*) FROM milestones WHERE first_purchase_month = history_month) AS first_buyers,
       (SELECT count(*) FROM milestones WHERE signup_month <= history_month) AS cum_signups,
       (SELECT count(*) FROM milestones WHERE first_purchase_month <= history_month)
           AS cum_first_buyers
FROM (
    SELECT unnest(generate_series(
        min(least(signup_month, first_purchase_month)),
        max(greatest(signup_month, first_purchase_month)),
        INTERVAL 1 MONTH
    ))::DATE AS history_month
    FROM milestones
)
