WITH closes AS (
    SELECT month_end, CAST(month_end + INTERVAL 8 DAY AS TIMESTAMP) AS close_at
    FROM (SELECT DISTINCT last_day(txn_date) AS month_end FROM txn_feed WHERE txn_date IS NOT NULL)
    UNION ALL
    SELECT NULL, NULL
),
chosen AS (
    SELECT c.month_end AS closed_month, f.*
    FROM closes c
    JOIN txn_feed f ON c.month_end IS NULL OR f.received_at < c.close_at
    QUALIFY row_number() OVER (PARTITION BY c.month_end, f.event_id ORDER BY f.received_at DESC) = 1
),
counted AS (
    SELECT closed_month, customer_id, last_day(txn_date) AS month_end,
           CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END AS amount
    FROM chosen
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL
          AND lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal')
),
flows AS (
    SELECT customer_id, month_end,
           CAST(coalesce(sum(amount) FILTER (WHERE closed_month = month_end), 0) AS BIGINT) AS flow_at_close,
           CAST(coalesce(sum(amount) FILTER (WHERE closed_month IS NULL), 0) AS BIGINT) AS flow_now
    FROM counted
    GROUP BY 1, 2
)
SELECT customer_id, month_end, flow_at_close, flow_now, flow_now - flow_at_close AS adjustment
FROM flows
WHERE flow_now <> flow_at_close
