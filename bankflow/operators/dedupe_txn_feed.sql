SELECT event_id, customer_id, txn_date, txn_type, txn_amount, channel, received_at, memo
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn FROM txn_feed)
WHERE rn = 1
