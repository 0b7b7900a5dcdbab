SELECT transaction_id, category, status, amount, count(*) OVER stratum AS stratum_size,
       stratum_size / ceil(stratum_size / 50) AS weight
FROM $payments
WINDOW stratum AS (PARTITION BY category, status)
QUALIFY row_number() OVER (stratum ORDER BY md5(transaction_id), transaction_id)
        <= ceil(stratum_size / 50)
