WITH incoming AS $sat_customer_info_load, former AS (FROM prior_sat_customer_info)
SELECT *, 'kept' AS outcome FROM former ANTI JOIN incoming USING (customer_hash_key, load_date)
UNION ALL
SELECT *, 'replaced' FROM incoming SEMI JOIN former USING (customer_hash_key, load_date)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN former USING (customer_hash_key, load_date)
