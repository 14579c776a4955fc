SELECT * FROM change_events
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_ms DESC, event_id DESC) = 1
