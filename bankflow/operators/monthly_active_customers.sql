WITH activity AS (
    SELECT customer_id, CAST(month(txn_date) AS INTEGER) AS month_num, rpad(monthname(txn_date), 9, ' ') AS month_txn,
           CAST(count(*) FILTER (WHERE txn_type = 'deposit') AS BIGINT) AS count_deposit,
           CAST(count(*) FILTER (WHERE txn_type = 'purchase') AS BIGINT) AS count_purchase,
           CAST(count(*) FILTER (WHERE txn_type = 'withdrawal') AS BIGINT) AS count_withdraw
    FROM customer_transactions
    GROUP BY 1, 2, 3
)
SELECT month_num, month_txn, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM activity
WHERE count_deposit >= 2 AND count_purchase + count_withdraw >= 1
GROUP BY 1, 2
ORDER BY month_num NULLS LAST
