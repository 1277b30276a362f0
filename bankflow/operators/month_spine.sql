SELECT customer_id, unnest([DATE '2020-01-31', DATE '2020-02-29', DATE '2020-03-31', DATE '2020-04-30']) AS month_end
FROM (SELECT DISTINCT customer_id FROM customer_transactions)
