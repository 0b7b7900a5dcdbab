WITH activity AS (
    SELECT customer_id, min(paid_month) OVER customer AS cohort_month,
           year(paid_at) * 12 + month(paid_at) AS month_index,
           (month_index - min(month_index) OVER customer)::INT AS months_since
    FROM $payments
    WHERE status = 'completed'
    WINDOW customer AS (PARTITION BY customer_id)
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention
FROM activity
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
