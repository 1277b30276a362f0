WITH current_events AS (
    SELECT event_id, customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn FROM txn_feed)
    WHERE rn = 1
)
SELECT customer_id,
       CAST(sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END) AS BIGINT) AS balance,
       CAST(count(*) AS BIGINT) AS txn_count,
       max(txn_date) AS last_txn_date
FROM current_events
WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL AND txn_type IN ('deposit', 'purchase', 'withdrawal')
GROUP BY customer_id
