WITH current_events AS (
    SELECT event_id, customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn FROM txn_feed)
    WHERE rn = 1
),
per_month AS (
    SELECT customer_id, last_day(txn_date) AS month_end,
           count(*) FILTER (WHERE txn_type = 'deposit') AS deposits,
           count(*) FILTER (WHERE txn_type IN ('purchase', 'withdrawal')) AS spends
    FROM current_events
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT month_end, CAST(count(*) AS BIGINT) AS customer_count
FROM per_month
WHERE deposits >= 2 AND spends >= 1
GROUP BY month_end
