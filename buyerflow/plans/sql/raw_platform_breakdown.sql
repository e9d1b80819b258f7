SELECT report_month, marketplace_name AS platform_raw, platform, sum(revenue) AS rev_platform,
       count(*) AS txn_platform, count(DISTINCT customer_id) AS cust_platform,
       platform_label IS NOT NULL
           AND marketplace_name
               = max(marketplace_name) OVER (PARTITION BY report_month, platform_label)
           AS printed,
       round_even(
           sum(revenue)::DOUBLE
               / nullif(sum(sum(revenue)) OVER (PARTITION BY report_month), 0)::DOUBLE * 100 * 10,
           0
       ) / 10 + 0 AS rev_share
FROM window_sales GROUP BY report_month, marketplace_name, platform, platform_label
