WITH calendar AS (
    SELECT category, DATE '2026-01-01' + unnest(range(365))::INT AS date_day
    FROM (SELECT DISTINCT category FROM order_lines WHERE category IS NOT NULL)
),
sums AS (
    SELECT
        date_day,
        category,
        coalesce(sum(net) FILTER (sold_on = date_day), 0) AS net_revenue,
        coalesce(sum(net) FILTER (date_day - sold_on BETWEEN 0 AND 6), 0) AS revenue_7d,
        coalesce(sum(net) FILTER (sold_on BETWEEN DATE '2026-01-01' AND date_day),
            0) AS revenue_ytd,
        sum(net) FILTER (date_day - sold_on BETWEEN 7 AND 13) AS week_before
    FROM calendar
    JOIN (SELECT category, order_day::DATE AS sold_on, net_revenue AS net
        FROM fct_daily_sales) USING (category)
    GROUP BY ALL
)
SELECT * EXCLUDE (week_before),
    if(week_before > 0, (revenue_7d * 100)::DOUBLE / (week_before * 100)::DOUBLE - 1,
        NULL) AS growth_7d
FROM sums
