WITH RECURSIVE ties AS $customer_ties,
reach (origin_id, customer_id) AS (
    SELECT customer_id, customer_id FROM raw_transactions
    UNION
    SELECT origin_id, neighbour_id FROM reach JOIN ties USING (customer_id)
)
SELECT customer_id, min(origin_id) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
