WITH active AS (
    SELECT DISTINCT customer_id, last_day(txn_date) AS month_end FROM customer_transactions WHERE txn_date IS NOT NULL
),
starts AS (
    SELECT customer_id, min(month_end) AS start_month_end FROM active GROUP BY 1
),
sizes AS (
    SELECT start_month_end, count(*) AS customers FROM starts GROUP BY 1
),
months AS (
    SELECT start_month_end, customers, last_day(CAST(unnest(generate_series(date_trunc('month', start_month_end), (SELECT max(month_end) FROM active), INTERVAL 1 MONTH)) AS DATE)) AS month_end
    FROM sizes
)
SELECT m.start_month_end, m.month_end, m.customers, count(a.customer_id) AS active_customers, count(a.customer_id) / m.customers AS retained
FROM months m
LEFT JOIN (SELECT * FROM active JOIN starts USING (customer_id)) a ON a.start_month_end = m.start_month_end AND a.month_end = m.month_end
GROUP BY 1, 2, 3
