SELECT
    order_id, customer_id, status AS current_status, total_amount,
    event_time AS last_modified_at, op AS last_operation
FROM change_events
WHERE ts_ms <= epoch_ms(TIMESTAMP '2026-10-15')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_ms DESC, event_id DESC) = 1
    AND op <> 'd'
