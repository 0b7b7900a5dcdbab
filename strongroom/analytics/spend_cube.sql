SELECT currency, category, customer_country, status,
       grouping(category, customer_country, status)::INT AS rolled_up, count(*) AS payment_count,
       count(DISTINCT customer_id) AS customer_count, sum(amount) AS total_amount
FROM $payments
GROUP BY currency, CUBE (category, customer_country, status)
