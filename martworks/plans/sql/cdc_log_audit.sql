WITH marked AS (
    SELECT
        *,
        count(DISTINCT event_id) OVER (PARTITION BY order_id, ts_ms) > 1 AS is_tied,
        ts_ms > min(ts_ms) FILTER (op = 'd') OVER (PARTITION BY order_id) AS follows_delete
    FROM raw_cdc_events
)
SELECT
    order_id,
    count(DISTINCT event_id) AS events,
    count(*) - count(DISTINCT event_id) AS redelivered,
    count(DISTINCT event_id) FILTER (op = 'c') AS creates,
    count(DISTINCT event_id) FILTER (is_tied) AS tied_events,
    count(DISTINCT event_id) FILTER (follows_delete) AS after_delete
FROM marked
GROUP BY order_id
HAVING creates <> 1 OR redelivered + tied_events + after_delete > 0
