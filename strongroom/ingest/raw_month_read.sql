SELECT *, strftime(load_date, '%Y%m')::INT AS load_month
FROM raw_transactions
WHERE load_date >= '2025-02-15' AND load_date < '2025-04-10'
