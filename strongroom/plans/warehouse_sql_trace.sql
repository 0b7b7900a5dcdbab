SELECT link_hash_key, transaction_id, raw_rows, first_load_date, last_load_date,
       coalesce(version_count, 0) AS version_count, coalesce(anomaly_rows, 0) AS anomaly_rows
FROM $link_transaction_load
JOIN (
    SELECT transaction_hash_key AS link_hash_key, count(*) AS raw_rows,
           min(load_date) AS first_load_date, max(load_date) AS last_load_date
    FROM raw_transactions GROUP BY ALL
) USING (link_hash_key)
LEFT JOIN (
    SELECT link_hash_key, count(*) AS version_count FROM $sat_transaction_details_load GROUP BY ALL
) USING (link_hash_key)
LEFT JOIN (
    SELECT link_hash_key, count(*) AS anomaly_rows FROM $gold_anomaly_transactions GROUP BY ALL
) USING (link_hash_key)
