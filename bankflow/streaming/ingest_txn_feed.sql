WITH current_events AS (
    SELECT event_id, customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn FROM txn_feed)
    WHERE rn = 1
)
SELECT event_id, customer_id, txn_date, txn_type, txn_amount, received_at
FROM current_events
WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL AND txn_amount > 0
  AND txn_type IN ('deposit', 'purchase', 'withdrawal')
