SELECT txn_id, category_raw, category FROM sales
