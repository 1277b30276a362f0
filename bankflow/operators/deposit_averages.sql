WITH deposits AS (
    SELECT customer_id, CAST(count(*) AS BIGINT) AS count_deposit, CAST(sum(txn_amount) AS BIGINT) AS total_amt
    FROM customer_transactions
    WHERE txn_type = 'deposit'
    GROUP BY customer_id
)
SELECT CAST(round(avg(CAST(count_deposit AS DECIMAL(18, 0)))) AS BIGINT) AS avg_count_deposit,
       CAST(round(CAST(sum(total_amt) AS DOUBLE) / sum(count_deposit)) AS BIGINT) AS avg_deposit
FROM deposits
