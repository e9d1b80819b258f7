WITH sums AS (
    SELECT m.report_month, c.category,
           sum(if(s.report_month = m.report_month, s.revenue, 0)) AS revenue,
           sum(if(s.report_month = m.report_month - INTERVAL 12 MONTH, s.revenue, 0))
               AS revenue_year_before,
           sum(if(year(s.report_month) = year(m.report_month), s.revenue, 0)) AS revenue_ytd,
           sum(if(s.report_month > m.report_month - INTERVAL 12 MONTH, s.revenue, 0)) AS revenue_12m
    FROM months m
    JOIN (SELECT label AS category FROM category_map UNION SELECT 'Other') c ON true
    LEFT JOIN sales s ON s.category = c.category AND s.report_month <= m.report_month
    GROUP BY 1, 2
)
SELECT *,
       round_even(
           (revenue::DOUBLE - revenue_year_before::DOUBLE)
               / abs(nullif(revenue_year_before, 0))::DOUBLE * 100 * 100,
           0
       ) / 100 + 0 AS yoy_growth
FROM sums
