SELECT txn_id, marketplace_name, platform FROM sales
