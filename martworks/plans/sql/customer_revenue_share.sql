WITH buyers AS (
    SELECT customer_id, coalesce(sum(net_amount), 0) AS lifetime_spend FROM measured_orders
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        rank() OVER (ORDER BY lifetime_spend DESC) AS spend_rank,
        sum(lifetime_spend) OVER (ORDER BY lifetime_spend DESC) AS running,
        (sum(lifetime_spend) OVER () * 100)::DOUBLE AS all_cents
    FROM buyers
)
SELECT
    customer_id, lifetime_spend, spend_rank,
    if(all_cents > 0, (lifetime_spend * 10000)::DOUBLE / all_cents, 0) AS share_pct,
    if(all_cents > 0, (running * 10000)::DOUBLE / all_cents, 0) AS cumulative_pct
FROM ranked
