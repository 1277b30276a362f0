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
),
pct AS (
    SELECT region_id,
           percentile_cont(0.5) WITHIN GROUP (ORDER BY duration) AS median,
           percentile_cont(0.8) WITHIN GROUP (ORDER BY duration) AS pctil80,
           percentile_cont(0.95) WITHIN GROUP (ORDER BY duration) AS pctil95
    FROM moves GROUP BY region_id
),
per_region AS (
    SELECT region_id, count(*) AS number_of_nodes, count(DISTINCT node_id) AS num_unique_nodes,
           count(DISTINCT customer_id) AS num_unique_customer
    FROM customer_nodes GROUP BY region_id
)
SELECT r.region_id, r.region_name,
       CAST(p.number_of_nodes AS BIGINT) AS number_of_nodes,
       CAST(p.num_unique_nodes AS BIGINT) AS num_unique_nodes,
       CAST(p.num_unique_customer AS BIGINT) AS num_unique_customer,
       q.median, q.pctil80, q.pctil95
FROM regions r
JOIN per_region p ON p.region_id = r.region_id
LEFT JOIN pct q ON q.region_id = r.region_id
