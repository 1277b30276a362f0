WITH flows AS (
    SELECT customer_id, last_day(txn_date) AS month_end,
           sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE 0 END) AS deposit,
           sum(CASE WHEN txn_type = 'purchase' THEN txn_amount ELSE 0 END) AS purchase,
           sum(CASE WHEN txn_type = 'withdrawal' THEN txn_amount ELSE 0 END) AS withdrawal
    FROM customer_transactions
    GROUP BY 1, 2
)
SELECT customer_id, month_end, CAST(deposit AS BIGINT) AS deposit, CAST(purchase AS BIGINT) AS purchase,
       CAST(withdrawal AS BIGINT) AS withdrawal
FROM flows
