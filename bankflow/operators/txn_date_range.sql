SELECT max(txn_date) AS max_txn_date, min(txn_date) AS min_txn_date FROM customer_transactions
