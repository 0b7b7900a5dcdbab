-- Each ordered pair of customers with a common account or address.
WITH uses AS (
    SELECT customer_id, 'account' AS kind, account_id AS value FROM raw_transactions
    UNION
    SELECT customer_id, 'email', translate(trim(customer_email, ' '),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM raw_transactions
)
SELECT DISTINCT own.customer_id, other.customer_id AS neighbour_id
FROM uses own
JOIN uses other USING (kind, value)
WHERE value != ''
