SELECT * EXCLUDE (load_date, record_source), min(load_date) AS load_date, record_source,
       count(*) - 1 AS copies_removed
FROM raw_transactions
GROUP BY ALL
