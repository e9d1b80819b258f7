SELECT date_trunc('hour', created_at) AS hour_start, platform, count(*) AS attempts,
       count(*) FILTER (status = 'SUCCESS') AS successes, successes / attempts AS success_share
FROM labelled_txns GROUP BY 1, 2
