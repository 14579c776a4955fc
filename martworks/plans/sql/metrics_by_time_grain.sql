SELECT
    grain,
    date_trunc(grain, order_date)::DATE AS period_start,
    count(*) AS total_orders,
    sum(total_amount) AS gross_amount,
    sum(net_amount) AS net_sales_revenue,
    (sum(net_amount) * 100)::DOUBLE / (count(*) * 100) AS average_order_value
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM measured_orders)
GROUP BY ALL
