WITH span AS (
    SELECT date_trunc('month', min(txn_date)) AS first_day, last_day(max(txn_date)) AS last_day FROM customer_transactions
),
days AS (
    SELECT CAST(unnest(generate_series(first_day - INTERVAL 30 DAY, CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM span
),
daily AS (
    SELECT customer_id, txn_date AS day,
           sum(CASE WHEN txn_type = 'deposit' THEN txn_amount
                    WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount END) AS net
    FROM customer_transactions
    GROUP BY 1, 2
),
balances AS (
    SELECT c.customer_id, d.day, coalesce(sum(n.net) OVER (PARTITION BY c.customer_id ORDER BY d.day), 0) AS balance
    FROM (SELECT DISTINCT customer_id FROM customer_transactions) c
    CROSS JOIN days d
    LEFT JOIN daily n ON n.customer_id = c.customer_id AND n.day = d.day
),
needs AS (
    SELECT day, greatest(balance, 0) AS need,
           greatest(avg(balance) OVER (PARTITION BY customer_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS average_need
    FROM balances
),
totals AS (
    SELECT day, sum(need) AS need, sum(average_need) AS average_need FROM needs GROUP BY 1
)
SELECT last_day(t.day) AS month_end,
       CAST(max(p.need) AS BIGINT) AS data_month_end,
       CAST(max(p.average_need) AS DOUBLE) AS data_average,
       CAST(max(t.need) AS BIGINT) AS data_real_time
FROM totals t
JOIN span s ON t.day >= s.first_day
JOIN totals p ON p.day = CAST(date_trunc('month', t.day) - INTERVAL 1 DAY AS DATE)
GROUP BY 1
