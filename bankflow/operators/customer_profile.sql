WITH flows AS (
    SELECT customer_id, last_day(txn_date) AS month_end,
           sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE 0 END) AS deposit,
           sum(CASE WHEN txn_type = 'purchase' THEN txn_amount ELSE 0 END) AS purchase,
           sum(CASE WHEN txn_type = 'withdrawal' THEN txn_amount ELSE 0 END) AS withdrawal
    FROM customer_transactions
    GROUP BY 1, 2
),
spine AS (
    SELECT customer_id, unnest([DATE '2020-01-31', DATE '2020-02-29', DATE '2020-03-31', DATE '2020-04-30']) AS month_end
    FROM (SELECT DISTINCT customer_id FROM customer_transactions)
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
        SELECT customer_id, region_id, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC NULLS FIRST, end_date DESC NULLS FIRST, node_id DESC NULLS FIRST, region_id DESC NULLS FIRST) AS rn FROM customer_nodes
    ) WHERE rn = 1
),
steps AS (
    SELECT customer_id, region_id, node_id, start_date,
           lead(node_id) OVER w AS next_node_id,
           lead(region_id) OVER w AS next_region_id,
           lead(start_date) OVER w AS next_start_date
    FROM customer_nodes
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, node_id ASC NULLS LAST, region_id ASC NULLS LAST)
),
moves AS (
    SELECT customer_id, region_id, CAST(next_start_date - start_date AS INTEGER) AS duration
    FROM steps
    WHERE next_node_id <> node_id
),
ids AS (SELECT customer_id FROM customer_nodes UNION SELECT customer_id FROM customer_transactions),
stays AS (SELECT customer_id, count(*) AS stay_count FROM customer_nodes GROUP BY 1),
move_counts AS (SELECT customer_id, count(*) AS move_count FROM moves GROUP BY 1),
txn AS (
    SELECT customer_id, count(*) AS txn_count,
           count(*) FILTER (WHERE txn_type = 'deposit') AS deposit_count,
           sum(txn_amount) FILTER (WHERE txn_type = 'deposit') AS deposit_total
    FROM customer_transactions GROUP BY 1
),
final AS (SELECT customer_id, closing_balance AS final_balance FROM history WHERE month_end = DATE '2020-04-30')
SELECT i.customer_id, l.region_id,
       CAST(coalesce(s.stay_count, 0) AS BIGINT) AS stay_count,
       CAST(coalesce(m.move_count, 0) AS BIGINT) AS move_count,
       CAST(coalesce(t.txn_count, 0) AS BIGINT) AS txn_count,
       CAST(coalesce(t.deposit_count, 0) AS BIGINT) AS deposit_count,
       CAST(t.deposit_total AS BIGINT) AS deposit_total,
       f.final_balance
FROM ids i
LEFT JOIN last_region l ON l.customer_id = i.customer_id
LEFT JOIN stays s ON s.customer_id = i.customer_id
LEFT JOIN move_counts m ON m.customer_id = i.customer_id
LEFT JOIN txn t ON t.customer_id = i.customer_id
LEFT JOIN final f ON f.customer_id = i.customer_id
