WITH parsed AS (SELECT message_id, TRY_CAST(payload AS JSON) AS body FROM raw_cdc_messages),
accepted AS (
    SELECT
        body ->> 'event_id' AS event_id,
        body ->> 'op' AS op,
        TRY_CAST(body ->> 'order_id' AS BIGINT) AS order_id,
        TRY_CAST(body ->> 'customer_id' AS BIGINT) AS customer_id,
        body ->> 'status' AS status,
        TRY_CAST(body ->> 'total_amount' AS DOUBLE) AS total_amount,
        read_time(body ->> 'event_timestamp') AS event_timestamp,
        TRY_CAST(body ->> 'ts_ms' AS BIGINT) AS ts_ms,
        message_id
    FROM parsed
    WHERE json_type(body, 'event_id') = 'VARCHAR'
        AND json_type(body, 'order_id') IN ('BIGINT', 'UBIGINT')
        AND json_type(body, 'ts_ms') IN ('BIGINT', 'UBIGINT')
)
SELECT * FROM accepted
WHERE op IN ('c', 'u', 'd') AND order_id IS NOT NULL AND ts_ms IS NOT NULL
QUALIFY message_id = min(message_id) OVER (PARTITION BY event_id)
