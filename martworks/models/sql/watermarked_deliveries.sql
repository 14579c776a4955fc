SELECT d.*, w.watermark,
    coalesce(w.watermark IS NULL OR order_date > w.watermark, false) AS is_loaded
FROM deliveries d
LEFT JOIN (
    SELECT run.delivered_at, coalesce(max(order_date), TIMESTAMP '1970-01-01') AS watermark
    FROM (SELECT DISTINCT delivered_at FROM deliveries) run
    JOIN deliveries earlier ON earlier.delivered_at < run.delivered_at
    GROUP BY ALL
) w USING (delivered_at)
