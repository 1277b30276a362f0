SELECT last_day(txn_date) AS month_end, txn_type,
       CAST(count(txn_type) AS BIGINT) AS count_type, CAST(sum(txn_amount) AS BIGINT) AS total_amt
FROM customer_transactions
GROUP BY 1, 2
