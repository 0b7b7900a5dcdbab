-- Each payment with its first dispute, if any, and whether a dispute called it fraud.
SELECT payment.*, disputed_at, coalesce(is_fraud, false) AS is_fraud
FROM $payments payment
LEFT JOIN (
    SELECT transaction_id, min(filed_at) AS disputed_at, bool_or(reason = 'fraud') AS is_fraud
    FROM chargebacks
    GROUP BY transaction_id
) USING (transaction_id)
