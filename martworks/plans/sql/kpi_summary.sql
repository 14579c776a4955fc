SELECT
    count(*) AS total_customers,
    coalesce(sum(lifetime_spend), 0) AS total_revenue,
    coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
    if(count(*) = 0, 0, (total_revenue * 100)::DOUBLE / (count(*) * 100)) AS avg_customer_ltv,
    (SELECT count(DISTINCT order_date::DATE) FROM order_lines) AS active_days
FROM dim_customers
