WITH distinct_rows AS (SELECT DISTINCT * FROM customer_nodes)
SELECT 'null_node' AS rule, CAST(count(*) FILTER (WHERE node_id IS NULL) AS BIGINT) AS violations FROM customer_nodes
UNION ALL
SELECT 'null_end', CAST(count(*) FILTER (WHERE end_date IS NULL) AS BIGINT) FROM customer_nodes
UNION ALL
SELECT 'end_before_start', CAST(count(*) FILTER (WHERE end_date < start_date) AS BIGINT) FROM customer_nodes
UNION ALL
SELECT 'unknown_region', CAST(count(*) AS BIGINT) FROM customer_nodes n
WHERE NOT EXISTS (SELECT 1 FROM regions r WHERE r.region_id = n.region_id)
UNION ALL
SELECT 'duplicate_row', CAST((SELECT count(*) FROM customer_nodes) - (SELECT count(*) FROM distinct_rows) AS BIGINT)
UNION ALL
SELECT 'same_start', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT customer_id, start_date, count(*) AS n FROM distinct_rows GROUP BY 1, 2)
UNION ALL
SELECT 'region_switch', CAST(count(*) AS BIGINT)
FROM (SELECT customer_id FROM customer_nodes GROUP BY customer_id HAVING count(DISTINCT region_id) > 1)
