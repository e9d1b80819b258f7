SELECT signup_month, date_diff('month', signup_month, report_month)::INT AS months_since,
       count(*) AS signups,
       count(*) FILTER (first_purchase_month < signup_month) AS bought_before,
       count(*) FILTER (first_purchase_month = report_month) AS activated,
       count(*) FILTER (first_purchase_month BETWEEN signup_month AND report_month)
           AS cum_activated,
       cum_activated / signups AS activated_share
FROM milestones JOIN months ON report_month >= signup_month
WHERE signup_month >= DATE '2024-01-01' GROUP BY 1, 2
