SELECT *, coalesce(CASE WHEN max(daily_revenue) OVER () > 0
    THEN (daily_revenue * 2000)::HUGEINT // (max(daily_revenue) OVER () * 100)::HUGEINT END,
        0)::INT AS bar_length
FROM (
    SELECT row_number() OVER (ORDER BY order_day DESC NULLS LAST)::INT AS position, order_day,
        sum(total_orders)::BIGINT AS daily_orders, sum(net_revenue) AS daily_revenue
    FROM fct_daily_sales
    GROUP BY order_day
    QUALIFY position <= 6
)
