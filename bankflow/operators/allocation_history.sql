SELECT customer_id, region_id, node_id, start_date, end_date,
       CAST(end_date - start_date AS INTEGER) AS diff_date,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, node_id ASC NULLS LAST, region_id ASC NULLS LAST) AS BIGINT) AS row_num
FROM customer_nodes
ORDER BY customer_id
