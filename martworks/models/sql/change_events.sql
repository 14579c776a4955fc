SELECT DISTINCT *, read_time(event_timestamp) AS event_time, read_money(total_amount) AS amount
FROM raw_cdc_events
