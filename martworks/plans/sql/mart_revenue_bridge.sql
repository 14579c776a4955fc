WITH completed AS (
    SELECT
        total_amount AS header,
        (SELECT count(*) FROM stg_customers c WHERE c.customer_id = o.customer_id) AS accounts,
        (SELECT sum(coalesce(subtotal, 0)) FROM stg_order_items i
            WHERE i.order_id = o.order_id) AS lines
    FROM stg_orders o
    WHERE status = 'completed'
),
terms (position, amount) AS (
    SELECT 1, header * accounts FROM completed
    UNION ALL SELECT 2, header * (1 - accounts) FROM completed WHERE accounts > 1
    UNION ALL SELECT 3, header FROM completed WHERE accounts = 0
    UNION ALL SELECT 4, -header FROM completed WHERE lines IS NULL
    UNION ALL SELECT 5, lines FROM completed WHERE header IS NULL
    UNION ALL SELECT 6, lines - header FROM completed
    UNION ALL SELECT 7, lines FROM completed
),
steps (position, step) AS (
    VALUES (1, 'customer_mart'), (2, 'repeated_customer'), (3, 'unknown_customer'),
        (4, 'no_lines'), (5, 'no_header_amount'), (6, 'lines_differ'), (7, 'sales_mart')
)
SELECT position, step, count(nullif(amount, 0)) AS order_rows, coalesce(sum(amount), 0) AS amount
FROM steps LEFT JOIN terms USING (position)
GROUP BY ALL
