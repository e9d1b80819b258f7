PIVOT metric_values
ON name IN (
    tpc_new_all, tpc_new_same_month, tpc_new_prev_month,
    tpc_existing_all, tpc_existing_retained, tpc_existing_reactivated
)
USING max(value)
