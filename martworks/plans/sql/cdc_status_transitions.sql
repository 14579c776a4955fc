WITH moves AS (
    SELECT
        order_id,
        lag(if(op = 'd', 'deleted', status)) OVER by_time AS from_state,
        if(op = 'd', 'deleted', status) AS to_state,
        ts_ms - lag(ts_ms) OVER by_time AS duration
    FROM change_events
    WINDOW by_time AS (PARTITION BY order_id ORDER BY ts_ms, event_id)
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT order_id) AS orders,
    avg(duration) AS avg_ms, max(duration) AS max_ms
FROM moves
WHERE duration IS NOT NULL
GROUP BY ALL
