SELECT report_month,
       count(*) FILTER (variant_id IS NULL) AS null_variant,
       count(variant_id) FILTER (listings IS NULL) AS unlisted_variant,
       count(listings) AS null_category,
       sum(revenue) AS revenue,
       count(*) OVER () AS months_affected
FROM window_sales WHERE category_raw IS NULL GROUP BY report_month
