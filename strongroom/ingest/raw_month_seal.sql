SELECT *, strftime(load_date, '%Y%m')::INT AS load_month, load_date < '2025-06-01' AS sealed
FROM raw_transactions
