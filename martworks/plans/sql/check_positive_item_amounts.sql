SELECT * EXCLUDE (product_id, category) FROM stg_order_items
WHERE unit_price <= 0 OR quantity <= 0 OR subtotal <= 0
