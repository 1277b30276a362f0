WITH ledger AS (
    WITH current_events AS (
        SELECT event_id, customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount, received_at
        FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn FROM txn_feed)
        WHERE rn = 1
    )
    SELECT event_id, customer_id, txn_date, txn_type, txn_amount, received_at
    FROM current_events
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL AND txn_amount > 0
      AND txn_type IN ('deposit', 'purchase', 'withdrawal')
),
allocations AS (
    WITH winners AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY customer_id, start_date ORDER BY changed_at DESC, change_id DESC) AS rn
            FROM node_changes
        ) WHERE rn = 1
    )
    SELECT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes n
    WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.customer_id = n.customer_id AND w.start_date = n.start_date)
    UNION ALL
    SELECT customer_id, region_id, node_id, start_date, end_date FROM winners WHERE op = 'upsert'
),
flows AS (
    SELECT customer_id, last_day(txn_date) AS month_end,
           sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE 0 END) AS deposit,
           sum(CASE WHEN txn_type = 'purchase' THEN txn_amount ELSE 0 END) AS purchase,
           sum(CASE WHEN txn_type = 'withdrawal' THEN txn_amount ELSE 0 END) AS withdrawal
    FROM ledger
    GROUP BY 1, 2
),
spine AS (
    SELECT customer_id, unnest([DATE '2020-01-31', DATE '2020-02-29', DATE '2020-03-31', DATE '2020-04-30']) AS month_end
    FROM (SELECT DISTINCT customer_id FROM ledger)
),
net AS (
    SELECT s.customer_id, s.month_end, CAST(f.deposit - f.purchase - f.withdrawal AS BIGINT) AS net_flow
    FROM spine s
    LEFT JOIN flows f ON s.customer_id = f.customer_id AND s.month_end = f.month_end
),
balance AS (
    SELECT customer_id, month_end, net_flow,
           CAST(sum(net_flow) OVER m AS BIGINT) AS closing_balance,
           lag(net_flow) OVER m AS previous_txn,
           CAST(row_number() OVER m AS BIGINT) AS row_num
    FROM net
    WINDOW m AS (PARTITION BY customer_id ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
history AS (
    SELECT customer_id, month_end, coalesce(net_flow, 0) AS monthly_txn, previous_txn, closing_balance, row_num,
           lag(closing_balance) OVER (PARTITION BY customer_id ORDER BY month_end) AS previous_cb
    FROM balance
),
last_region AS (
    SELECT customer_id, region_id FROM (
        SELECT customer_id, region_id, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC NULLS FIRST, end_date DESC NULLS FIRST, node_id DESC NULLS FIRST, region_id DESC NULLS FIRST) AS rn FROM allocations
    ) WHERE rn = 1
)
SELECT l.region_id, h.month_end,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(h.closing_balance) AS BIGINT) AS funded_customers,
       CAST(sum(h.closing_balance) AS BIGINT) AS total_balance,
       CAST(count(*) FILTER (WHERE h.closing_balance < 0) AS BIGINT) AS negative_customers
FROM history h
LEFT JOIN last_region l ON l.customer_id = h.customer_id
GROUP BY l.region_id, h.month_end
