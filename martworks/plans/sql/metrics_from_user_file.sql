SELECT
    date_trunc('month', registered_at)::DATE AS registered_month,
    country,
    count(*) AS customers,
    count(*) FILTER (total_orders >= 1) AS buyers,
    count(*) FILTER (total_orders >= 2) AS repeat_buyers,
    sum(lifetime_spend) AS customer_revenue,
    repeat_buyers / nullif(buyers, 0) AS repeat_rate,
    (customer_revenue * 100)::DOUBLE / (customers * 100) AS avg_customer_ltv
FROM dim_customers
GROUP BY 1, 2
