SELECT r.region_name, CAST(count(DISTINCT n.customer_id) AS BIGINT) AS num_unique_customer
FROM customer_nodes n
JOIN regions r ON r.region_id = n.region_id
GROUP BY r.region_name
