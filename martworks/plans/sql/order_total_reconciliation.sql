WITH headers AS (SELECT order_id, max(total_amount) AS header_total FROM stg_orders GROUP BY ALL),
lines AS (
    SELECT order_id, count(*) AS n, sum(unit_price * quantity) AS priced FROM stg_order_items
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_id,
    coalesce(n, 0) AS line_count,
    coalesce(priced, 0) AS line_total,
    header_total,
    header_total - line_total AS difference,
    CASE
        WHEN headers.order_id IS NULL THEN 'no_header'
        WHEN n IS NULL THEN 'no_lines'
        WHEN header_total IS NULL THEN 'no_amount'
        WHEN difference = 0 THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM headers FULL JOIN lines USING (order_id)
