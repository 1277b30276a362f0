SELECT DISTINCT event_id, received_at, customer_id, txn_date,
       CAST(CAST(received_at AS DATE) - txn_date AS INTEGER) AS lateness_days
FROM txn_feed
WHERE txn_date IS NOT NULL AND CAST(received_at AS DATE) - txn_date >= 3
