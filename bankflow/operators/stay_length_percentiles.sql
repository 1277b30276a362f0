WITH completed AS (
    SELECT region_id, CAST(end_date - start_date AS INTEGER) AS days
    FROM customer_nodes
    WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31' AND end_date >= start_date
)
SELECT region_id, CAST(count(*) AS BIGINT) AS stays,
       percentile_cont(0.5) WITHIN GROUP (ORDER BY days) AS p50,
       percentile_cont(0.9) WITHIN GROUP (ORDER BY days) AS p90,
       max(days) AS max_days
FROM completed
GROUP BY region_id
