WITH stays AS (
    SELECT customer_id, region_id, node_id, start_date, end_date,
           lag(node_id) OVER w AS prev_node_id, lag(region_id) OVER w AS prev_region_id
    FROM customer_nodes
    WHERE node_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, node_id ASC NULLS LAST, region_id ASC NULLS LAST)
),
runs AS (
    SELECT customer_id, region_id, node_id, start_date, end_date FROM stays
    WHERE prev_node_id IS NULL OR prev_node_id <> node_id OR prev_region_id IS DISTINCT FROM region_id
),
run_steps AS (
    SELECT customer_id, region_id, start_date, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, node_id ASC NULLS LAST, region_id ASC NULLS LAST) AS next_run_start FROM runs
)
SELECT customer_id, region_id, CAST(next_run_start - start_date AS INTEGER) AS duration
FROM run_steps
WHERE next_run_start IS NOT NULL
