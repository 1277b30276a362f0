WITH winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, start_date ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM node_changes
    ) WHERE rn = 1
),
remaining AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC) AS r2
    FROM winners WHERE op <> 'delete'
)
SELECT customer_id, region_id, node_id, start_date, end_date FROM remaining WHERE r2 = 1
