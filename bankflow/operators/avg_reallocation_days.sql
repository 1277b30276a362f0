WITH steps AS (
    SELECT customer_id, region_id, node_id, start_date,
           lead(node_id) OVER w AS next_node_id,
           lead(region_id) OVER w AS next_region_id,
           lead(start_date) OVER w AS next_start_date
    FROM customer_nodes
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, node_id ASC NULLS LAST, region_id ASC NULLS LAST)
),
moves AS (
    SELECT customer_id, region_id, CAST(next_start_date - start_date AS INTEGER) AS duration
    FROM steps
    WHERE next_node_id <> node_id
)
SELECT CAST(round(avg(CAST(duration AS DECIMAL(18, 0)))) AS BIGINT) AS average_to_change_node FROM moves
