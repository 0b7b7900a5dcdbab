SELECT merchant_id, merchant_name, v.category, count(*) AS transaction_count,
       sum(amount) AS total_amount, sum(amount) / count(*) AS avg_amount,
       count(*) FILTER (status = 'completed') AS completed_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       count(*) FILTER (is_suspicious) AS suspicious_count
FROM $sat_transaction_details_load v
JOIN $link_transaction_load USING (link_hash_key)
JOIN $hub_merchant_load USING (merchant_hash_key)
GROUP BY ALL
