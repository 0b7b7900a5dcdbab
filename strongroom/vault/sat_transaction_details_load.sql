SELECT DISTINCT ON (link_hash_key, load_date) *
FROM $transaction_states
ORDER BY hashdiff
