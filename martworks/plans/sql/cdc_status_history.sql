WITH steps AS (
    SELECT
        *,
        row_number() OVER by_time AS step,
        op <> 'd' AND (step = 1 OR lag(op) OVER by_time = 'd'
            OR status IS DISTINCT FROM lag(status) OVER by_time) AS opens
    FROM change_events
    WINDOW by_time AS (PARTITION BY order_id ORDER BY ts_ms, event_id)
)
SELECT
    order_id,
    (count(*) FILTER (opens) OVER by_step)::INT AS version,
    status,
    ts_ms AS valid_from_ms,
    lead(ts_ms) OVER by_step AS valid_to_ms,
    coalesce(lead(op) OVER by_step = 'd', false) AS ended_by_delete
FROM steps
WHERE opens OR op = 'd'
WINDOW by_step AS (PARTITION BY order_id ORDER BY step)
QUALIFY opens
