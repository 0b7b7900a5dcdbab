WITH incoming AS $hub_customer_load
SELECT *, 'kept' AS outcome FROM prior_hub_customer ANTI JOIN incoming USING (customer_hash_key)
UNION ALL
SELECT *, 'replaced' FROM incoming SEMI JOIN prior_hub_customer USING (customer_hash_key)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN prior_hub_customer USING (customer_hash_key)
