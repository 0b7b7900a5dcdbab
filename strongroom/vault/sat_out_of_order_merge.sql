-- However the rows are sliced, the satellite ends up as a single load would leave it.
FROM $sat_transaction_details_load
