WITH stays AS (
    SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date, coalesce(end_date, DATE '9999-12-31') AS last_date
    FROM customer_nodes
    WHERE node_id IS NOT NULL
),
changes AS (
    SELECT customer_id, start_date AS day FROM stays
    UNION
    SELECT customer_id, CAST(last_date + INTERVAL 1 DAY AS DATE) FROM stays WHERE last_date < DATE '9999-12-31'
),
parts AS (
    SELECT customer_id, day, coalesce(CAST(lead(day) OVER c - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS part_end
    FROM changes
    WINDOW c AS (PARTITION BY customer_id ORDER BY day)
),
held AS (
    SELECT p.customer_id, p.day, p.part_end, s.region_id, s.node_id
    FROM parts p
    JOIN stays s ON s.customer_id = p.customer_id AND s.start_date <= p.day AND s.last_date >= p.day
    QUALIFY row_number() OVER (
        PARTITION BY p.customer_id, p.day
        ORDER BY s.start_date DESC, s.end_date DESC NULLS FIRST, s.node_id DESC, s.region_id DESC NULLS FIRST) = 1
),
begins AS (
    SELECT *, CASE WHEN lag(part_end) OVER c + INTERVAL 1 DAY = day AND lag(node_id) OVER c = node_id
                        AND lag(region_id) OVER c IS NOT DISTINCT FROM region_id THEN 0 ELSE 1 END AS is_new
    FROM held
    WINDOW c AS (PARTITION BY customer_id ORDER BY day)
),
runs AS (
    SELECT *, sum(is_new) OVER (PARTITION BY customer_id ORDER BY day) AS run FROM begins
)
SELECT customer_id, region_id, node_id, min(day) AS valid_from, max(part_end) AS valid_to
FROM runs
GROUP BY customer_id, region_id, node_id, run
