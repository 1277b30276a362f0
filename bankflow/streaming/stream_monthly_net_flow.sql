WITH on_time AS (
    SELECT * FROM txn_feed
    WHERE txn_date IS NOT NULL AND received_at < CAST(last_day(txn_date) + INTERVAL 8 DAY AS TIMESTAMP)
),
current_events AS (
    SELECT event_id, customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn FROM on_time)
    WHERE rn = 1
)
SELECT customer_id, last_day(txn_date) AS month_end,
       CAST(sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END) AS BIGINT) AS net_flow,
       CAST(count(*) AS BIGINT) AS events
FROM current_events
WHERE customer_id IS NOT NULL AND txn_amount IS NOT NULL AND txn_type IN ('deposit', 'purchase', 'withdrawal')
GROUP BY 1, 2
