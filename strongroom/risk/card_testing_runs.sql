WITH linked AS (
    SELECT *, coalesce(lag(status) OVER trail = 'failed'
                       AND epoch(paid_at - lag(paid_at) OVER trail) <= 600, false) AS continues
    FROM $payments
    WHERE account_id != ''
    WINDOW trail AS (PARTITION BY account_id ORDER BY paid_at, transaction_id)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues)
                  OVER (PARTITION BY account_id ORDER BY paid_at, transaction_id) AS run_no
    FROM linked
)
SELECT transaction_id, account_id, amount, paid_at, count(*) OVER run - 1 AS failed_count,
       min(paid_at) OVER run AS run_start,
       count(DISTINCT if(status = 'failed', merchant_id, NULL)) OVER run AS merchant_count
FROM numbered
WINDOW run AS (PARTITION BY account_id, run_no)
QUALIFY status = 'completed' AND failed_count >= 3
