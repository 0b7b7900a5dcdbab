WITH RECURSIVE ties AS $customer_ties,
reach (customer_id, hops, nearest_source_id) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM $fraud_sources
    UNION ALL
    SELECT neighbour_id, min(hops) + 1, min(nearest_source_id)
    FROM reach
    JOIN ties USING (customer_id)
    WHERE neighbour_id NOT IN (SELECT customer_id FROM recurring.reach)
    GROUP BY neighbour_id
)
FROM reach
