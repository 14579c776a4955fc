SELECT category, sum(subtotal) AS gross_revenue FROM stg_order_items GROUP BY ALL
