WITH versions AS (
    SELECT *, lead(received_at) OVER (PARTITION BY event_id ORDER BY received_at) AS replaced_at
    FROM (SELECT DISTINCT ON (event_id, received_at) * FROM txn_feed)
),
counted AS (
    SELECT customer_id, received_at, replaced_at,
           CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END AS amount
    FROM versions
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL
          AND lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal')
),
times AS (
    SELECT customer_id, received_at AS at_time FROM counted
    UNION
    SELECT customer_id, replaced_at FROM counted WHERE replaced_at IS NOT NULL
),
balances AS (
    SELECT t.customer_id, t.at_time, coalesce(sum(c.amount), 0) AS balance
    FROM times t
    LEFT JOIN counted c ON c.customer_id = t.customer_id AND c.received_at <= t.at_time
                       AND (c.replaced_at IS NULL OR c.replaced_at > t.at_time)
    GROUP BY 1, 2
)
SELECT customer_id, at_time AS alert_at, CAST(balance AS BIGINT) AS balance
FROM balances
QUALIFY balance < 0 AND coalesce(lag(balance) OVER (PARTITION BY customer_id ORDER BY at_time), 0) >= 0
