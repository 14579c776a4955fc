SELECT
    order_id, customer_id, status AS current_status, total_amount,
    event_time AS last_modified_at, op AS last_operation
FROM latest_events
