WITH judged AS (
    SELECT *, try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS price,
           CASE
               WHEN o_custkey IS NULL THEN 'no_customer'
               WHEN o_orderdate IS NULL THEN 'bad_time'
               WHEN o_totalprice IS NOT NULL AND price IS NULL THEN 'bad_money'
           END AS reject_reason,
           reject_reason IS NULL AS fits
    FROM orders
)
SELECT o_orderkey AS txn_id, reject_reason, if(fits, o_custkey::VARCHAR, NULL) AS customer_id,
       if(fits, o_orderdate, NULL) AS created_at,
       if(fits, if(o_orderstatus = 'F', 'SUCCESS', o_orderstatus), NULL) AS status,
       if(fits, price, NULL) AS total_price, NULL::DECIMAL(18, 2) AS fees,
       NULL::DECIMAL(18, 2) AS donation_amount, NULL::VARCHAR AS marketplace_name,
       NULL::BIGINT AS variant_id
FROM judged
