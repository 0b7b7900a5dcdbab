-- The merchant mart, with the landed messages standing in for the raw table.
WITH raw_transactions AS $message_archive_import
FROM $gold_top_merchants
