WITH RECURSIVE sources AS $fraud_sources,
edges AS (
    SELECT 'customer' AS node_type, customer_id AS node_id,
           'merchant' AS next_type, merchant_id AS next_id
    FROM raw_transactions
    UNION
    SELECT 'merchant', merchant_id, 'customer', customer_id FROM raw_transactions
), nodes AS (
    SELECT node_type, node_id, count(*) AS degree,
           if(node_type = 'customer' AND node_id IN (FROM sources),
              1 / (SELECT count(*) FROM sources), 0) AS seed
    FROM edges
    GROUP BY node_type, node_id
), walk AS (
    SELECT node_type, node_id, degree, seed AS risk, 0 AS step FROM nodes
    UNION ALL
    SELECT next_type, next_id, nodes.degree, 0.15 * seed + 0.85 * sum(risk / walk.degree), step + 1
    FROM walk
    JOIN edges USING (node_type, node_id)
    JOIN nodes ON nodes.node_type = next_type AND nodes.node_id = next_id
    WHERE step < 10
    GROUP BY next_type, next_id, nodes.degree, seed, step
)
SELECT node_type, node_id, risk FROM walk WHERE step = 10
