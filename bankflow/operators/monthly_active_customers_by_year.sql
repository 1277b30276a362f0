WITH activity AS (
    SELECT customer_id, CAST(year(txn_date) AS INTEGER) AS txn_year, CAST(month(txn_date) AS INTEGER) AS month_num,
           rpad(monthname(txn_date), 9, ' ') AS month_txn,
           count(*) FILTER (WHERE txn_type = 'deposit') AS count_deposit,
           count(*) FILTER (WHERE txn_type IN ('purchase', 'withdrawal')) AS count_spend
    FROM customer_transactions
    WHERE txn_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT txn_year, month_num, month_txn, CAST(count(*) AS BIGINT) AS customer_count
FROM activity
WHERE count_deposit >= 2 AND count_spend >= 1
GROUP BY 1, 2, 3
