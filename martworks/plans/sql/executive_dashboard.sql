WITH panels (panel, position, label, orders_text, revenue, detail, average, bar_length) AS (
    SELECT 'kpi', 1, format('{:,} customers, {} days', total_customers, active_days),
        format('{:,}', total_orders), total_revenue, NULL,
            avg_customer_ltv::VARCHAR::DECIMAL(38, 2), NULL
    FROM kpi_summary
    UNION ALL
    SELECT 'category', position, category, format('{:,}', orders), net_revenue,
        revenue_share_pct::VARCHAR::DECIMAL(38, 1) || '%', NULL, bar_length
    FROM category_performance
    UNION ALL
    SELECT 'customer', position, customer_name, total_orders::VARCHAR, lifetime_spend,
        concat_ws(
            ' ',
            coalesce(nullif(country, ''), 'N/A'),
            coalesce(first_order_date::DATE::VARCHAR, '-'),
            coalesce(most_recent_order_date::DATE::VARCHAR, '-')
        ),
        NULL, NULL
    FROM top_customers
    UNION ALL
    SELECT 'trend', position, order_day::DATE::VARCHAR, format('{:,}', daily_orders), daily_revenue,
        NULL, NULL, bar_length
    FROM recent_daily_trend
)
SELECT
    panel, position, label, orders_text,
    format('${:,.2f}', revenue::DOUBLE) AS revenue_text,
    coalesce(detail, format('${:,.2f}', average::DOUBLE)) AS detail,
    bar_length
FROM panels
