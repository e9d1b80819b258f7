WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS buyers
    FROM (SELECT DISTINCT customer_id, category FROM window_sales)
)
SELECT a.category AS category_a, b.category AS category_b, a.buyers AS buyers_a,
       b.buyers AS buyers_b, count(*) AS shared_buyers, shared_buyers / a.buyers AS confidence,
       confidence / (b.buyers / (SELECT count(DISTINCT customer_id) FROM bought)) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.category <> b.category
GROUP BY 1, 2, 3, 4
