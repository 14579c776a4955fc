SELECT
    date_trunc('hour', epoch_ms(ts_ms)) AS hour_start,
    count(*) AS events,
    count(*) FILTER (op = 'c') AS creates,
    count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes,
    coalesce(sum(amount) FILTER (op = 'c'), 0) AS created_amount
FROM change_events
GROUP BY ALL
