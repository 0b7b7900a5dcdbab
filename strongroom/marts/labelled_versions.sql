-- Each transaction version with its anomaly reason, null if it is unremarkable.
SELECT *, coalesce(if(amount > 5000, 'large_amount', NULL),
                   if(status = 'failed' AND amount > 100, 'large_failed', NULL),
                   if(is_suspicious, 'flagged_by_system', NULL)) AS anomaly_reason
FROM $sat_transaction_details_load
