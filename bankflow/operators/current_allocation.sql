SELECT customer_id, region_id, node_id, start_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC NULLS FIRST, end_date DESC NULLS FIRST, node_id DESC NULLS FIRST, region_id DESC NULLS FIRST) AS rn
    FROM customer_nodes
    WHERE node_id IS NOT NULL AND start_date <= DATE '2020-04-30'
      AND (end_date IS NULL OR end_date >= DATE '2020-04-30')
) WHERE rn = 1
