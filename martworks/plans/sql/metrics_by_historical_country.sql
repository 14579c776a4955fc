SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    country,
    count(*) AS total_orders,
    sum(total_amount) AS gross_amount,
    sum(net_amount) AS net_sales_revenue,
    (sum(net_amount) * 100)::DOUBLE / (count(*) * 100) AS average_order_value
FROM (
    SELECT *, (
        SELECT arg_max_null(country, extracted_at) FROM extracts e
        WHERE e.customer_id = o.customer_id AND extracted_at <= order_date
    ) AS country
    FROM measured_orders o
)
GROUP BY ALL
