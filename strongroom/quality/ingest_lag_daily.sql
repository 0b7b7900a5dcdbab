WITH lags AS (
    SELECT load_date::DATE AS load_day, record_source,
           (epoch_us(load_date) - epoch_us(event_time)) / 1e6 AS seconds
    FROM $timed_rows
)
SELECT load_day, record_source, count(*) AS row_count,
       count(*) - count(seconds) AS unreadable_count, count(*) FILTER (seconds < 0) AS early_count,
       count(*) FILTER (seconds > 3600) AS late_count,
       list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS median_lag,
       list(seconds ORDER BY seconds NULLS LAST)[(99 * count(seconds) + 99) // 100] AS p99_lag,
       max(seconds) AS max_lag
FROM lags
GROUP BY load_day, record_source
