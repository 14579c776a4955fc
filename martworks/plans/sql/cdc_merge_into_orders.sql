SELECT *, 'extract' AS origin FROM stg_orders ANTI JOIN latest_events USING (order_id)
UNION ALL
SELECT
    order_id,
    customer_id,
    coalesce(
        (SELECT min(order_date) FROM stg_orders o WHERE o.order_id = l.order_id),
        (SELECT min(event_time) FROM change_events e WHERE e.order_id = l.order_id)
    ),
    status,
    amount,
    if(order_id IN (SELECT order_id FROM stg_orders), 'updated', 'inserted')
FROM latest_events l
WHERE op <> 'd'
