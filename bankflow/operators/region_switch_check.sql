SELECT CAST(coalesce(sum(regions_seen - 1), 0) AS BIGINT) AS extra_region_count
FROM (SELECT customer_id, count(DISTINCT region_id) AS regions_seen FROM customer_nodes GROUP BY customer_id)
