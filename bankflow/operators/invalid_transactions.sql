SELECT * FROM (
    SELECT customer_id, txn_date, txn_type, txn_amount,
           CASE WHEN txn_date IS NULL THEN 'null_date'
                WHEN txn_type IS NULL THEN 'null_type'
                WHEN txn_amount IS NULL THEN 'null_amount'
                WHEN txn_amount <= 0 THEN 'non_positive_amount'
                WHEN txn_type NOT IN ('deposit', 'purchase', 'withdrawal') THEN 'unknown_type'
                WHEN txn_date < DATE '2020-01-01' OR txn_date > DATE '2020-04-30' THEN 'out_of_range'
           END AS reason
    FROM customer_transactions
) WHERE reason IS NOT NULL
