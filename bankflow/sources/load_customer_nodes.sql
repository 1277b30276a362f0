SELECT customer_id, region_id, node_id, start_date, end_date
FROM customer_nodes
WHERE customer_id IS NOT NULL AND region_id IS NOT NULL AND node_id IS NOT NULL AND start_date IS NOT NULL
  AND (end_date IS NULL OR end_date >= start_date)
