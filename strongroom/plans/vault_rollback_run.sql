WITH remaining AS (
    FROM raw_transactions
    WHERE record_source IS DISTINCT FROM 'stream.mobile'
       OR load_date < '2025-03-24' OR load_date >= '2025-04-07'
),
former AS $vault_rows,
corrected AS (WITH raw_transactions AS (FROM remaining) FROM $vault_rows)
SELECT table_name, hash_key, load_date,
       CASE WHEN corrected.content IS NULL THEN 'removed'
            WHEN former.content IS NULL THEN 'added'
            ELSE 'changed' END AS change
FROM former
FULL JOIN corrected USING (table_name, hash_key, load_date)
WHERE former.content IS DISTINCT FROM corrected.content
