WITH spellings AS (
    SELECT customer_id, count(DISTINCT transaction_id) AS uses,
           translate(trim(customer_id, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id
    FROM raw_transactions
    GROUP BY customer_id
), masters AS (
    SELECT plain_id, first(customer_id ORDER BY uses DESC, customer_id) AS master_customer_id,
           count(*) AS spelling_count
    FROM spellings
    GROUP BY plain_id
)
SELECT customer_id, master_customer_id, md5(master_customer_id) AS master_hash_key, spelling_count
FROM spellings
JOIN masters USING (plain_id)
