SELECT *, version_count / sum(version_count) OVER (PARTITION BY load_day) AS day_share
FROM (
    SELECT load_date::DATE AS load_day, coalesce(anomaly_reason, 'unknown') AS anomaly_reason,
           count(*) AS version_count, sum(amount) AS total_amount
    FROM $labelled_versions
    GROUP BY ALL
)
