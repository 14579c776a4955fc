WITH RECURSIVE addresses AS (
    SELECT customer_id, nullif(trim(email, ' '), '') AS address FROM stg_customers
    UNION SELECT customer_id, nullif(trim(email, ' '), '') FROM extracts
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM addresses a
    JOIN addresses b USING (address)
),
reachable (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size
FROM reachable
GROUP BY ALL
