SELECT * EXCLUDE (event_time, amount, is_old)
FROM (SELECT *, ts_ms < epoch_ms(TIMESTAMP '2026-10-15') AS is_old FROM change_events)
QUALIFY NOT is_old
    OR row_number() OVER (PARTITION BY order_id, is_old ORDER BY ts_ms DESC, event_id DESC) = 1
