WITH t AS (SELECT customer_id, count(*) AS n FROM customer_transactions GROUP BY 1),
s AS (SELECT customer_id, count(*) AS n FROM customer_nodes GROUP BY 1)
SELECT customer_id, 'no_allocation' AS side, CAST(n AS BIGINT) AS rows FROM t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.customer_id = t.customer_id)
UNION ALL
SELECT customer_id, 'no_transactions' AS side, CAST(n AS BIGINT) AS rows FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.customer_id = s.customer_id)
