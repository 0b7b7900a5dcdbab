WITH hub AS (FROM prior_hub_customer), link AS (FROM prior_link_transaction),
     sat AS (FROM prior_sat_customer_info),
tests (test_name, rows_checked, failures) AS (
    SELECT 'hub_key_unique', count(*), count(*) - count(DISTINCT customer_hash_key) FROM hub
    UNION ALL
    SELECT 'link_key_unique', count(*), count(*) - count(DISTINCT link_hash_key) FROM link
    UNION ALL
    SELECT 'sat_key_unique', count(*), count(*) - count(DISTINCT (customer_hash_key, load_date))
    FROM sat
    UNION ALL
    SELECT 'link_account_not_null', count(*), count(*) - count(account_hash_key) FROM link
    UNION ALL
    SELECT 'link_customer_in_hub', count(*),
           count(*) FILTER (customer_hash_key NOT IN (SELECT customer_hash_key FROM hub))
    FROM link
    UNION ALL
    SELECT 'sat_customer_in_hub', count(*),
           count(*) FILTER (customer_hash_key NOT IN (SELECT customer_hash_key FROM hub))
    FROM sat
    UNION ALL
    SELECT 'hub_has_satellite', count(*),
           count(*) FILTER (customer_hash_key NOT IN (SELECT customer_hash_key FROM sat))
    FROM hub
    UNION ALL
    SELECT 'sat_hashdiff_matches', count(*), count(*) FILTER (
               hashdiff != md5(concat(customer_name, customer_email, customer_country)))
    FROM sat
)
SELECT *, failures = 0 AS passed FROM tests
