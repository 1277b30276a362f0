SELECT customer_id, txn_date, txn_type, txn_amount
FROM customer_transactions
WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_type IS NOT NULL AND txn_amount IS NOT NULL
