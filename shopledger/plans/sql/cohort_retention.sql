WITH cohorts AS (
    SELECT entity_id AS user_id, date_trunc('month', registration_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_users
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_no, cohort_size,
       count(DISTINCT user_id) AS active_users, count(*) AS order_count, active_users / cohort_size AS retention
FROM cohorts JOIN current_orders USING (user_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, month_no, cohort_size
