WITH mondays AS (
    SELECT unnest(generate_series(
        date_trunc('week', min(load_date)), max(load_date), INTERVAL 7 DAY)) AS snapshot_at
    FROM raw_transactions
)
SELECT DISTINCT ON (customer_hash_key, snapshot_at)
       customer_hash_key, snapshot_at, load_date AS sat_load_date, hashdiff
FROM mondays
JOIN $sat_customer_info_load ON load_date <= snapshot_at
ORDER BY load_date DESC
