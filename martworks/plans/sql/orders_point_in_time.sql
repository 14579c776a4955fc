SELECT o.*, customer_name, email, country, valid_from
FROM stg_orders o
LEFT JOIN customers_snapshot v
    ON o.customer_id = v.customer_id AND valid_from <= order_date
        AND coalesce(valid_to > order_date, true)
