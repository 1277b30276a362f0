WITH daily AS (
    SELECT customer_id, txn_type = 'deposit' AS comes_in, txn_date, sum(txn_amount) AS amount
    FROM customer_transactions
    WHERE txn_date IS NOT NULL AND txn_amount > 0 AND txn_type IN ('deposit', 'purchase', 'withdrawal')
    GROUP BY 1, 2, 3
),
units AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id, comes_in ORDER BY txn_date) AS upto FROM daily
),
matched AS (
    SELECT i.customer_id, i.txn_date AS came_on, o.txn_date AS left_on, least(i.upto, o.upto) - greatest(i.upto - i.amount, o.upto - o.amount) AS amount
    FROM units i
    JOIN units o ON o.customer_id = i.customer_id AND NOT o.comes_in AND o.upto - o.amount < i.upto AND i.upto - i.amount < o.upto
    WHERE i.comes_in
),
parts AS (
    SELECT customer_id, came_on, greatest(left_on - came_on, 0) AS days_held, amount FROM matched
    UNION ALL
    SELECT i.customer_id, i.txn_date, NULL, i.amount - coalesce(sum(m.amount), 0)
    FROM units i
    LEFT JOIN matched m ON m.customer_id = i.customer_id AND m.came_on = i.txn_date
    WHERE i.comes_in
    GROUP BY i.customer_id, i.txn_date, i.amount
)
SELECT last_day(came_on) AS month_end, CAST(days_held AS INTEGER) AS days_held, CAST(sum(amount) AS BIGINT) AS amount, count(DISTINCT customer_id) AS customers
FROM parts
WHERE amount > 0
GROUP BY 1, 2
