PIVOT metric_values
ON name IN (
    rpu_new_all, rpu_new_same_month, rpu_new_prev_month,
    rpu_existing_all, rpu_existing_retained, rpu_existing_reactivated
)
USING max(value)
