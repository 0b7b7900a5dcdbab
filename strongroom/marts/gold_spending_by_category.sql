-- Every version has its link row, so the link need not be joined.
SELECT category, count(*) AS transaction_count, sum(amount) AS total_amount,
       total_amount / transaction_count AS avg_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, count(*) FILTER (is_suspicious) AS suspicious_count
FROM $sat_transaction_details_load
GROUP BY category
