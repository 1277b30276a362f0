WITH current_events AS (
    SELECT event_id, customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn FROM txn_feed)
    WHERE rn = 1
)
SELECT txn_type, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(txn_amount) AS BIGINT) AS total_amt
FROM current_events
GROUP BY txn_type
