WITH entries AS (
    SELECT 'raw' AS kind, load_date, amount FROM raw_transactions
    UNION ALL SELECT 'link', load_date, NULL FROM $link_transaction_load
    UNION ALL SELECT 'state', load_date, NULL FROM $transaction_states
    UNION ALL SELECT 'version', load_date, amount FROM $sat_transaction_details_load
)
SELECT load_date::DATE AS load_day,
       count(*) FILTER (kind = 'raw') AS raw_rows,
       sum(amount) FILTER (kind = 'raw') AS raw_amount,
       count(*) FILTER (kind = 'link') AS new_links,
       count(*) FILTER (kind = 'version') AS stored_versions,
       coalesce(sum(amount) FILTER (kind = 'version'), 0) AS stored_amount,
       count(*) FILTER (kind = 'state') - stored_versions AS lost_versions,
       raw_rows - stored_versions - lost_versions AS repeat_rows
FROM entries
GROUP BY load_day
