WITH RECURSIVE entries AS (
    SELECT DISTINCT customer_id, txn_type, txn_date, txn_amount
    FROM customer_transactions
    WHERE txn_date IS NOT NULL AND txn_type IS NOT NULL AND txn_amount > 0
),
fits AS (
    SELECT a.customer_id, a.txn_type, a.txn_date AS a_date, a.txn_amount AS a_amount, b.txn_date AS b_date, b.txn_amount AS b_amount,
           count(*) OVER (PARTITION BY a.customer_id, a.txn_type, a.txn_date, a.txn_amount) AS of_a,
           count(*) OVER (PARTITION BY a.customer_id, a.txn_type, b.txn_date, b.txn_amount) AS of_b
    FROM entries a
    JOIN entries b ON b.customer_id = a.customer_id AND b.txn_type = a.txn_type
        AND b.txn_date BETWEEN a.txn_date + 26 AND a.txn_date + 33
        AND 20 * abs(b.txn_amount - a.txn_amount) <= a.txn_amount
),
links AS (
    SELECT * FROM fits WHERE of_a = 1 AND of_b = 1
),
series AS (
    SELECT customer_id, txn_type, a_date AS first_date, b_date AS last_date, b_amount AS last_amount, 2 AS payments
    FROM links l
    WHERE NOT EXISTS (SELECT 1 FROM links p WHERE p.customer_id = l.customer_id AND p.txn_type = l.txn_type AND p.b_date = l.a_date AND p.b_amount = l.a_amount)
    UNION ALL
    SELECT s.customer_id, s.txn_type, s.first_date, l.b_date, l.b_amount, s.payments + 1
    FROM series s
    JOIN links l ON l.customer_id = s.customer_id AND l.txn_type = s.txn_type AND l.a_date = s.last_date AND l.a_amount = s.last_amount
)
SELECT customer_id, txn_type, last_date, last_amount, first_date, payments
FROM series
WHERE payments >= 3
QUALIFY row_number() OVER (PARTITION BY customer_id, txn_type, last_date, last_amount ORDER BY payments DESC) = 1
    AND NOT EXISTS (SELECT 1 FROM links l WHERE l.customer_id = series.customer_id AND l.txn_type = series.txn_type AND l.a_date = series.last_date AND l.a_amount = series.last_amount)
