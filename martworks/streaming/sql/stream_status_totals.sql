SELECT status AS current_status, count(*) AS orders, coalesce(sum(amount), 0) AS amount
FROM latest_events
WHERE op <> 'd'
GROUP BY ALL
