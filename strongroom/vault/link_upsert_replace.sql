WITH incoming AS $link_transaction_load
SELECT *, 'kept' AS outcome FROM prior_link_transaction ANTI JOIN incoming USING (link_hash_key)
UNION ALL
SELECT *, 'replaced' FROM incoming SEMI JOIN prior_link_transaction USING (link_hash_key)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN prior_link_transaction USING (link_hash_key)
