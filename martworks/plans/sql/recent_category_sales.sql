SELECT
    row_number() OVER (
        ORDER BY order_day DESC NULLS LAST, net_revenue DESC NULLS LAST, category NULLS LAST
    )::INT AS position,
    * EXCLUDE (gross_revenue)
FROM fct_daily_sales
QUALIFY position <= 6
