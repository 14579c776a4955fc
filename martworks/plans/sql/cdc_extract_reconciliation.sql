WITH compared AS (
    SELECT
        order_id, op, l.status AS log_status, amount AS log_amount,
        count(o.order_id) AS extract_rows,
        bool_or(
            o.customer_id IS NOT DISTINCT FROM l.customer_id
            AND o.status IS NOT DISTINCT FROM l.status
            AND o.total_amount IS NOT DISTINCT FROM l.amount
        ) AS agrees
    FROM latest_events l LEFT JOIN stg_orders o USING (order_id)
    GROUP BY ALL
)
SELECT
    order_id,
    CASE
        WHEN op = 'd' THEN if(extract_rows > 0, 'deleted_but_present', NULL)
        WHEN extract_rows = 0 THEN 'missing_in_extract'
        WHEN NOT agrees THEN 'differs'
    END AS verdict,
    log_status, log_amount, extract_rows
FROM compared
WHERE verdict IS NOT NULL
