SELECT r.region_name,
       CAST(count(*) AS BIGINT) AS number_of_nodes,
       CAST(count(DISTINCT n.node_id) AS BIGINT) AS num_unique_nodes
FROM customer_nodes n
JOIN regions r ON r.region_id = n.region_id
GROUP BY r.region_name
