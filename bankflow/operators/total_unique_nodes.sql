SELECT CAST(count(DISTINCT node_id) * count(DISTINCT region_id) AS BIGINT) AS total_unique_nodes
FROM customer_nodes
