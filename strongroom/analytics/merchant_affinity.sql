WITH visits AS (
    SELECT merchant_id, customer_id, count(*) OVER (PARTITION BY merchant_id) AS customers
    FROM raw_transactions
    GROUP BY merchant_id, customer_id
), pairs AS (
    SELECT own.merchant_id, other.merchant_id AS other_merchant_id, count(*) AS shared_customers,
           count(*) / (any_value(own.customers + other.customers) - count(*)) AS similarity
    FROM visits own
    JOIN visits other ON own.customer_id = other.customer_id
                     AND own.merchant_id != other.merchant_id
    GROUP BY ALL
    HAVING shared_customers >= 2
)
SELECT merchant_id, (row_number() OVER best)::INT AS affinity_rank, * EXCLUDE (merchant_id)
FROM pairs
WINDOW best AS (PARTITION BY merchant_id ORDER BY similarity DESC, other_merchant_id)
QUALIFY affinity_rank <= 5
