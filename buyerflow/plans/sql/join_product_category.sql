SELECT txn_id, variant_id, category_raw, listings FROM sales
