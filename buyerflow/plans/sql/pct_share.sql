PIVOT (
    SELECT report_month, name || '_pct' AS name,
           round_even(value / nullif(whole, 0) * 100 * 100, 0) / 100 + 0 AS share
    FROM figures JOIN core_layout USING (section, place)
)
ON name IN (
    rev_new_all_pct, rev_existing_all_pct, rev_new_same_month_pct, rev_new_prev_month_pct,
    rev_existing_retained_pct, rev_existing_reactivated_pct,
    cust_new_same_month_pct, cust_new_prev_month_pct, cust_existing_all_pct,
    cust_existing_retained_pct, cust_existing_reactivated_pct,
    txn_new_all_pct, txn_new_same_month_pct, txn_new_prev_month_pct, txn_harvested_new_pct,
    txn_existing_all_pct, txn_existing_retained_pct, txn_existing_reactivated_pct
)
USING max(share)
