SELECT
    customer_id, name AS customer_name, lower(email) AS email, country,
    read_time(created_at) AS created_at, raw
FROM raw_customers raw
