-- An expired month is archived if the first update has taken all its rows.
WITH months AS (
    SELECT strftime(load_date, '%Y%m')::INT AS load_month, count(*) AS landed,
           max(load_date) < '2025-03-15' AS is_archived
    FROM raw_transactions GROUP BY ALL
)
SELECT load_month, if(is_archived, 0, landed) AS raw_rows,
       if(is_archived, landed, 0) AS archived_rows,
       count(*) FILTER (table_name LIKE 'hub%') AS hub_rows,
       count(*) FILTER (table_name = 'link_transaction') AS link_rows,
       count(*) FILTER (table_name = 'sat_transaction_details') AS transaction_versions,
       count(*) FILTER (table_name = 'sat_customer_info') AS customer_versions
FROM months
LEFT JOIN $vault_rows ON strftime(load_date, '%Y%m')::INT = load_month
GROUP BY ALL
