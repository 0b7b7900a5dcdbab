SELECT *, (
    SELECT count(*)
    FROM $sat_transaction_details_load v
    WHERE v.load_date >= '2025-06-24' AND v.category IS NOT DISTINCT FROM mart.category
) AS versions_added
FROM $gold_spending_by_category mart
