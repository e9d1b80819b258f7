SELECT report_month, if(signup_month IS NULL, 'no_signup', 'signup_after_purchase') AS cause,
       count(DISTINCT customer_id) AS buyers, count(*) AS purchases, sum(revenue) AS revenue
FROM classified SEMI JOIN months USING (report_month) WHERE segment = 'unknown' GROUP BY ALL
