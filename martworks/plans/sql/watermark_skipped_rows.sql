SELECT
    order_id, delivered_at, order_date, watermark,
    CASE WHEN order_date IS NULL THEN 'undated' WHEN order_date = watermark THEN 'at_watermark'
        ELSE 'older' END AS reason,
    EXISTS (
        SELECT 1 FROM deliveries earlier
        WHERE earlier.order_id = d.order_id AND earlier.delivered_at < d.delivered_at
    ) AS is_update
FROM watermarked_deliveries d
WHERE NOT is_loaded
