PIVOT (
    SELECT report_month, name || '_mom' AS name,
           round_even((value - previous) / abs(nullif(previous, 0)) * 100 * 100, 0) / 100 + 0
               AS growth
    FROM (
        SELECT *, lag(value) OVER (PARTITION BY name ORDER BY report_month) AS previous
        FROM base_values
    )
)
ON name IN (
    gross_sales_mom, rev_new_all_mom, rev_existing_all_mom, rev_new_same_month_mom,
    rev_new_prev_month_mom, rev_existing_retained_mom, rev_existing_reactivated_mom,
    total_new_signups_mom, cust_new_same_month_mom, cust_new_prev_month_mom, cust_existing_all_mom,
    cust_existing_retained_mom, cust_existing_reactivated_mom,
    txn_total_mom, txn_new_all_mom, txn_new_same_month_mom, txn_new_prev_month_mom,
    txn_harvested_new_mom, txn_existing_all_mom, txn_existing_retained_mom,
    txn_existing_reactivated_mom
)
USING max(growth)
