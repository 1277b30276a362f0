WITH bounds AS (
    SELECT date_trunc('month', min(txn_date)) AS lo, date_trunc('month', max(txn_date)) AS hi FROM customer_transactions
),
months AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM bounds, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(m)
),
flows AS (
    SELECT customer_id, last_day(txn_date) AS month_end,
           sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE 0 END) AS deposit,
           sum(CASE WHEN txn_type = 'purchase' THEN txn_amount ELSE 0 END) AS purchase,
           sum(CASE WHEN txn_type = 'withdrawal' THEN txn_amount ELSE 0 END) AS withdrawal
    FROM customer_transactions
    GROUP BY 1, 2
),
spine AS (
    SELECT c.customer_id, m.month_end
    FROM (SELECT DISTINCT customer_id FROM customer_transactions) c JOIN months m ON TRUE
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
)
SELECT customer_id, month_end, monthly_txn, closing_balance FROM history
