SELECT CAST(count(*) AS BIGINT) AS observed_node_pairs
FROM (SELECT DISTINCT region_id, node_id FROM customer_nodes WHERE node_id IS NOT NULL AND region_id IS NOT NULL)
