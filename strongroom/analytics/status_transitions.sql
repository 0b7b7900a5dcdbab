WITH steps AS (
    SELECT lag(status) OVER life AS from_status, status AS to_status,
           epoch(load_date - lag(load_date) OVER life) AS seconds
    FROM $sat_transaction_details_load
    WINDOW life AS (PARTITION BY link_hash_key ORDER BY load_date)
)
SELECT from_status, to_status, count(*) AS transition_count, avg(seconds) AS avg_seconds,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS from_share
FROM steps
WHERE seconds IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
