WITH created AS (SELECT order_id, min(ts_ms) AS created_ms FROM change_events WHERE op = 'c'
    GROUP BY ALL),
settled AS (
    SELECT order_id, created_ms, min(ts_ms) FILTER (
        ts_ms >= created_ms AND (op = 'd' OR status IN ('completed', 'cancelled', 'returned'))
    ) AS settled_ms
    FROM created JOIN change_events USING (order_id)
    GROUP BY ALL
)
SELECT * FROM settled
WHERE coalesce(settled_ms, (SELECT max(ts_ms) FROM change_events)) > created_ms + 3600000
