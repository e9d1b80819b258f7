SELECT txn_id, report_month, total_price, fees, donation_amount, amount FROM sales
