WITH lines AS (
    SELECT DISTINCT order_id, product_id FROM stg_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
bounds AS (SELECT count(DISTINCT order_id) AS n, greatest(3, n / 1000) AS needed FROM lines),
twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS products
    FROM lines a JOIN lines b USING (order_id)
    WHERE b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= (SELECT needed FROM bounds)
),
threes AS (
    SELECT order_id, list_append(s.products, product_id) AS products
    FROM twos s JOIN lines USING (order_id)
    WHERE product_id > s.products[2]
    QUALIFY count(*) OVER (PARTITION BY s.products, product_id) >= (SELECT needed FROM bounds)
),
fours AS (
    SELECT order_id, list_append(s.products, product_id) AS products
    FROM threes s JOIN lines USING (order_id)
    WHERE product_id > s.products[3]
    QUALIFY count(*) OVER (PARTITION BY s.products, product_id) >= (SELECT needed FROM bounds)
)
SELECT
    array_to_string(products, ',') AS product_ids,
    len(products)::INT AS set_size,
    count(*) AS baskets,
    count(*) / (SELECT n FROM bounds) AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY products
