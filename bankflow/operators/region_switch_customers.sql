WITH ordered AS (
    SELECT customer_id, region_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, node_id ASC NULLS LAST, region_id ASC NULLS LAST) AS pos,
           count(*) OVER (PARTITION BY customer_id) AS stays
    FROM customer_nodes
)
SELECT customer_id, CAST(count(DISTINCT region_id) AS BIGINT) AS region_count,
       max(CASE WHEN pos = 1 THEN region_id END) AS first_region_id,
       max(CASE WHEN pos = stays THEN region_id END) AS last_region_id
FROM ordered
GROUP BY customer_id
HAVING count(DISTINCT region_id) >= 2
