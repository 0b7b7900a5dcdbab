-- Each raw row with its event time, null if that is unreadable.
SELECT *, CASE WHEN regexp_full_match(event_timestamp,
                        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                AND event_timestamp >= '0001'
               THEN try_cast(event_timestamp AS TIMESTAMP) END AS event_time
FROM raw_transactions
