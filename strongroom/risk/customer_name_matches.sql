-- Spelled out with substrings because DuckDB's edit distance counts bytes, not characters.
WITH named AS (
    SELECT customer_id, customer_country,
           translate(trim(customer_name, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM $customer_current
    WHERE name != ''
), shortened AS (
    SELECT *, left(name, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS place FROM named)
), pairs AS (
    SELECT a.customer_id, b.customer_id AS other_id, customer_country, a.name != b.name AS differ
    FROM shortened a
    JOIN shortened b USING (customer_country, place, rest)
    UNION ALL
    SELECT a.customer_id, b.customer_id, a.customer_country, true
    FROM shortened a
    JOIN named b ON a.customer_country = b.customer_country AND a.rest = b.name
)
SELECT DISTINCT least(pairs.customer_id, other_id) AS customer_id,
       greatest(pairs.customer_id, other_id) AS other_customer_id, customer_country,
       differ::INT AS edit_distance
FROM pairs
WHERE pairs.customer_id != other_id
