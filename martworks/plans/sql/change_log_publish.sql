WITH changes AS (
    SELECT
        *,
        if(row_number() OVER by_time = 1, 'c', 'u') AS op,
        replace(strftime(delivered_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS event_timestamp
    FROM deliveries
    WINDOW by_time AS (PARTITION BY order_id ORDER BY delivered_at)
    QUALIFY op = 'c'
        OR customer_id IS DISTINCT FROM lag(customer_id) OVER by_time
        OR status IS DISTINCT FROM lag(status) OVER by_time
        OR total_amount IS DISTINCT FROM lag(total_amount) OVER by_time
)
SELECT
    md5('orders/' || order_id || '/' || event_timestamp) AS event_id,
    'orders' AS entity, op, order_id::VARCHAR AS event_key,
    order_id, customer_id, status, total_amount::DOUBLE AS total_amount,
    event_timestamp, epoch_us(delivered_at) // 1000 AS ts_ms
FROM changes
