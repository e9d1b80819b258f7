WITH used AS (SELECT DISTINCT customer_id, report_month, platform FROM sales),
outcomes AS (
    SELECT m.report_month, before.platform, bool_or(now.platform = before.platform) AS same_platform
    FROM months m
    JOIN used before ON before.report_month = m.report_month - INTERVAL 1 MONTH
    LEFT JOIN used now ON now.customer_id = before.customer_id AND now.report_month = m.report_month
    GROUP BY m.report_month, before.platform, before.customer_id
)
SELECT report_month, platform, count(*) AS prev_buyers, count(*) FILTER (same_platform) AS stayed,
       count(*) FILTER (NOT same_platform) AS moved,
       count(*) FILTER (same_platform IS NULL) AS lapsed,
       round_even(stayed / prev_buyers * 100 * 100, 0) / 100 AS retention_rate
FROM outcomes GROUP BY report_month, platform
