WITH requested AS (
    SELECT translate(trim(customer_id, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM erasure_requests
    WHERE customer_id IS NOT NULL
), marked AS (
    SELECT *, translate(trim(customer_id, ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
              IN (FROM requested) AS erased
    FROM raw_transactions
)
SELECT transaction_id, customer_id, amount, if(erased, NULL, customer_name) AS customer_name,
       if(erased, NULL, customer_email) AS customer_email,
       if(erased, NULL, customer_country) AS customer_country, load_date, erased
FROM marked
