SELECT msg_partition, msg_offset, transaction_id, customer_id, amount,
       coalesce(if(amount > 5000, 'large_amount', NULL),
                if(status = 'failed' AND amount > 100, 'large_failed', NULL),
                if(is_suspicious, 'flagged_by_system', NULL)) AS anomaly_reason,
       vault.first_seen IS NOT NULL AS known_customer, vault.customer_email AS vault_email,
       vault.customer_country AS vault_country,
       coalesce(vault.customer_country != message.customer_country, false) AS country_differs
FROM $valid_messages message
LEFT JOIN $customer_current vault USING (customer_id)
WHERE anomaly_reason IS NOT NULL
