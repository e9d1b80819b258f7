SELECT report_month,
       count(*) FILTER (was) AS reported_purchases,
       count(*) FILTER (now AND NOT was) AS gained_purchases,
       count(*) FILTER (was AND NOT now) AS lost_purchases,
       reported_purchases + gained_purchases - lost_purchases AS settled_purchases,
       coalesce(sum(amount) FILTER (was), 0) AS reported_sales,
       coalesce(sum(amount) FILTER (now AND NOT was), 0) AS gained_sales,
       coalesce(sum(amount) FILTER (was AND NOT now), 0) AS lost_sales,
       reported_sales + gained_sales - lost_sales AS settled_sales
FROM (
    SELECT *, coalesce(status, '') = 'SUCCESS' AS was,
           coalesce(new_status, status, '') = 'SUCCESS' AS now
    FROM labelled_txns SEMI JOIN months USING (report_month)
    LEFT JOIN winning_changes USING (txn_id)
)
GROUP BY report_month
