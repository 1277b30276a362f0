WITH winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, start_date ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM node_changes
    ) WHERE rn = 1
),
merged AS (
    SELECT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes n
    WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.customer_id = n.customer_id AND w.start_date = n.start_date)
    UNION ALL
    SELECT customer_id, region_id, node_id, start_date, end_date FROM winners WHERE op = 'upsert'
),
days AS (SELECT unnest([DATE '2020-01-31', DATE '2020-02-29', DATE '2020-03-31', DATE '2020-04-30']) AS month_end)
SELECT d.month_end, n.region_id, n.node_id, CAST(count(DISTINCT n.customer_id) AS BIGINT) AS customer_count
FROM merged n
JOIN days d ON n.start_date <= d.month_end AND (n.end_date IS NULL OR n.end_date >= d.month_end)
WHERE n.node_id IS NOT NULL
GROUP BY d.month_end, n.region_id, n.node_id
