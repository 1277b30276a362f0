WITH entries AS (
    SELECT customer_id, txn_date, txn_type, txn_amount, last_day(txn_date) AS month_end,
           row_number() OVER (PARTITION BY customer_id ORDER BY txn_date, txn_type, txn_amount) AS place,
           CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END AS change
    FROM customer_transactions
    WHERE txn_date IS NOT NULL AND txn_amount IS NOT NULL AND txn_type IN ('deposit', 'purchase', 'withdrawal')
),
spans AS (
    SELECT customer_id, min(date_trunc('month', txn_date)) AS first_month, (SELECT date_trunc('month', max(txn_date)) FROM entries) AS last_month
    FROM entries GROUP BY 1
),
months AS (
    SELECT customer_id, last_day(CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM spans
)
SELECT customer_id, month_end, row_number() OVER (PARTITION BY customer_id, month_end ORDER BY place) AS line_no,
       txn_date, txn_type, txn_amount,
       CAST(sum(change) OVER (PARTITION BY customer_id ORDER BY place ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM entries
UNION ALL
SELECT m.customer_id, m.month_end, 0, NULL, NULL, NULL, CAST(coalesce(sum(e.change), 0) AS BIGINT)
FROM months m
LEFT JOIN entries e ON e.customer_id = m.customer_id AND e.month_end < m.month_end
GROUP BY 1, 2
