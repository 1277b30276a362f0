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
cohorts AS (
    SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS count_customer,
           CAST(count(*) FILTER (WHERE row_num = 1 AND closing_balance < 0) AS BIGINT) AS negative_cases,
           CAST(count(*) FILTER (WHERE row_num = 1 AND closing_balance > 0) AS BIGINT) AS positive_cases,
           CAST(count(*) FILTER (WHERE row_num = 2 AND previous_cb > 0 AND closing_balance > previous_cb * 1.05) AS BIGINT) AS increase_cb,
           CAST(count(*) FILTER (WHERE row_num = 2 AND previous_cb > 0 AND closing_balance < previous_cb * 0.95) AS BIGINT) AS decrease_cb,
           CAST(count(*) FILTER (WHERE row_num = 2 AND previous_cb > 0 AND closing_balance < 0) AS BIGINT) AS switch_to_negative
    FROM history
)
SELECT * FROM cohorts
