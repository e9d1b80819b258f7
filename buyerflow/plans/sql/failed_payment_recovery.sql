SELECT report_month, platform, count(*) AS failures, count(*) FILTER (wait <= 86400) AS recovered,
       avg(wait) FILTER (wait <= 86400) AS mean_wait_seconds
FROM (
    SELECT f.report_month, f.platform,
           (epoch_us(s.created_at) - epoch_us(f.created_at)) / 1e6 AS wait
    FROM (FROM labelled_txns SEMI JOIN months USING (report_month) WHERE status = 'FAILED') f
    ASOF LEFT JOIN sales s ON s.customer_id = f.customer_id AND f.created_at <= s.created_at
)
GROUP BY ALL
