SELECT customer_id, txn_date, txn_type, txn_amount, CAST(count(*) AS BIGINT) AS copies
FROM customer_transactions
GROUP BY customer_id, txn_date, txn_type, txn_amount
HAVING count(*) >= 2
