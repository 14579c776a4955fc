SELECT * FROM stg_orders JOIN stg_order_items USING (order_id)
