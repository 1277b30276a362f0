WITH days AS (SELECT unnest([DATE '2020-01-31', DATE '2020-02-29', DATE '2020-03-31', DATE '2020-04-30']) AS month_end)
SELECT d.month_end, n.region_id, n.node_id, CAST(count(DISTINCT n.customer_id) AS BIGINT) AS customer_count
FROM customer_nodes n
JOIN days d ON n.start_date <= d.month_end AND (n.end_date IS NULL OR n.end_date >= d.month_end)
WHERE n.node_id IS NOT NULL
GROUP BY d.month_end, n.region_id, n.node_id
