WITH deposits AS (
    SELECT customer_id, CAST(count(*) AS BIGINT) AS count_deposit, CAST(sum(txn_amount) AS BIGINT) AS total_amt
    FROM customer_transactions
    WHERE txn_type = 'deposit'
    GROUP BY customer_id
)
SELECT customer_id, count_deposit, total_amt FROM deposits
