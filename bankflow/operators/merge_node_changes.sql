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
