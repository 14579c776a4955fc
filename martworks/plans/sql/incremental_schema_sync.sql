SELECT
    order_id, d.customer_id, d.order_date,
    if(
        delivered_at < TIMESTAMP '2026-10-01',
        d.total_amount,
        TRY_CAST(round(TRY_CAST(raw.total_amount::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(14, 2))
    ) AS total_amount,
    if(delivered_at < TIMESTAMP '2026-10-01', NULL, d.channel) AS channel
FROM watermarked_deliveries d
JOIN (SELECT DISTINCT * FROM raw_order_deliveries) raw USING (order_id, delivered_at)
WHERE is_loaded
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY order_id)
