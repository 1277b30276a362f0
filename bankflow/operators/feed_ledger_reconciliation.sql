WITH current_events AS (
    SELECT event_id, customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn FROM txn_feed)
    WHERE rn = 1
),
feed_side AS (
    SELECT customer_id, last_day(txn_date) AS month_end, count(*) AS feed_count,
           sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END) AS feed_net
    FROM current_events
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL AND txn_amount > 0
      AND txn_type IN ('deposit', 'purchase', 'withdrawal')
    GROUP BY 1, 2
),
ledger_rows AS (
    SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount FROM customer_transactions
),
ledger_side AS (
    SELECT customer_id, last_day(txn_date) AS month_end, count(*) AS ledger_count,
           sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END) AS ledger_net
    FROM ledger_rows
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL AND txn_amount > 0
      AND txn_type IN ('deposit', 'purchase', 'withdrawal')
    GROUP BY 1, 2
)
SELECT coalesce(f.customer_id, l.customer_id) AS customer_id,
       coalesce(f.month_end, l.month_end) AS month_end,
       f.feed_count, f.feed_net, l.ledger_count, l.ledger_net,
       coalesce(f.feed_count, 0) - coalesce(l.ledger_count, 0) AS count_diff,
       coalesce(f.feed_net, 0) - coalesce(l.ledger_net, 0) AS net_diff,
       CASE WHEN l.customer_id IS NULL THEN 'only_in_feed'
            WHEN f.customer_id IS NULL THEN 'only_in_ledger'
            WHEN f.feed_count = l.ledger_count AND f.feed_net = l.ledger_net THEN 'matched'
            ELSE 'differs' END AS status
FROM feed_side f
FULL OUTER JOIN ledger_side l ON f.customer_id = l.customer_id AND f.month_end = l.month_end
