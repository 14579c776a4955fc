SELECT
    category,
    row_number() OVER (ORDER BY net DESC NULLS LAST, category NULLS LAST)::INT AS position,
    orders, units_sold, net AS net_revenue, gross AS gross_revenue,
    coalesce(CASE WHEN sum(net) OVER () > 0
        THEN (net * 10000)::DOUBLE / (sum(net) OVER () * 100)::DOUBLE END, 0) AS revenue_share_pct,
    coalesce(CASE WHEN max(net) OVER () > 0
        THEN (net * 2500)::HUGEINT // (max(net) OVER () * 100)::HUGEINT END, 0)::INT AS bar_length
FROM (
    SELECT category, sum(total_orders)::BIGINT AS orders, sum(items_sold)::BIGINT AS units_sold,
        sum(net_revenue) AS net, sum(gross_revenue) AS gross
    FROM fct_daily_sales
    GROUP BY ALL
)
