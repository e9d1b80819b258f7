WITH split AS (
    SELECT line_id, [nullif(field, '\N') FOR field IN string_split(line_text, chr(9))] AS f
    FROM txn_export_lines
),
checked AS (
    SELECT line_id, f,
        CASE
            WHEN len(f) <> 9 THEN 'field_count'
            WHEN NOT regexp_full_match(coalesce(f[1], ''), '[0-9]{1,18}')
              OR NOT regexp_full_match(coalesce(f[9], '0'), '[0-9]{1,18}') THEN 'bad_id'
            WHEN coalesce(f[2], '') = '' THEN 'no_customer'
            WHEN f[3] IS NULL OR length(f[3]) <> 19 OR f[3] < '1970'
              OR try_strptime(f[3], '%Y-%m-%d %H:%M:%S')::VARCHAR IS DISTINCT FROM f[3]
                THEN 'bad_time'
            WHEN false IN [
                regexp_full_match(money, '-?[0-9]{1,16}(\.[0-9]{1,2})?') FOR money IN f[5:7]
            ] THEN 'bad_money'
        END AS reject_reason
    FROM split
)
SELECT line_id, reject_reason, ok[1]::BIGINT AS txn_id, ok[2] AS customer_id,
       ok[3]::TIMESTAMP AS created_at, ok[4] AS status, ok[5]::DECIMAL(18, 2) AS total_price,
       ok[6]::DECIMAL(18, 2) AS fees, ok[7]::DECIMAL(18, 2) AS donation_amount,
       ok[8] AS marketplace_name, ok[9]::BIGINT AS variant_id
FROM (SELECT *, if(reject_reason IS NULL, f, NULL) AS ok FROM checked)
