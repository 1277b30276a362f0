WITH versions AS (
    SELECT DISTINCT event_id, received_at, customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount, channel FROM txn_feed
),
judged AS (
    SELECT CAST(received_at AS DATE) AS received_on, channel,
           received_at > min(received_at) OVER (PARTITION BY event_id) AS is_correction,
           NOT coalesce(customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount > 0 AND txn_type IN ('deposit', 'purchase', 'withdrawal'), false) AS is_invalid,
           coalesce(CAST(received_at AS DATE) - txn_date >= 3, false) AS is_late
    FROM versions
),
received AS (
    SELECT CAST(received_at AS DATE) AS received_on, channel, count(*) AS rows_received FROM txn_feed GROUP BY 1, 2
)
SELECT r.received_on, r.channel, r.rows_received, count(*) AS versions,
       count(*) FILTER (WHERE is_correction) AS corrections, count(*) FILTER (WHERE is_invalid) AS invalid, count(*) FILTER (WHERE is_late) AS late
FROM received r
JOIN judged j ON j.received_on = r.received_on AND j.channel IS NOT DISTINCT FROM r.channel
GROUP BY 1, 2, 3
