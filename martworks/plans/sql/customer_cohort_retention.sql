WITH members AS (
    SELECT *, date_trunc('month',
        min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM measured_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    coalesce(sum(net_amount), 0) AS net_revenue
FROM members JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
