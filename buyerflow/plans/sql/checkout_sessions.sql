SELECT customer_id, session_number, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS attempts, count(*) FILTER (status = 'SUCCESS') AS purchases,
       count(*) FILTER (status = 'FAILED') AS failures,
       coalesce(sum(amount) FILTER (status = 'SUCCESS'), 0) AS revenue
FROM (
    SELECT *, count(*) FILTER (previous IS NULL OR created_at > previous + INTERVAL 30 MINUTE)
              OVER (PARTITION BY customer_id ORDER BY created_at) AS session_number
    FROM (
        SELECT *, lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS previous
        FROM labelled_txns
    )
)
GROUP BY customer_id, session_number
