WITH buyers AS (
    SELECT
        customer_id,
        (DATE '2026-11-01' - max(order_date)::DATE)::INT AS recency_days,
        count(*) AS total_orders,
        coalesce(sum(net_amount), 0) AS lifetime_spend
    FROM measured_orders
    WHERE customer_id IS NOT NULL AND order_date < TIMESTAMP '2026-11-01'
    GROUP BY ALL
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY lifetime_spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
