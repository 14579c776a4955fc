SELECT DISTINCT
    customer_id, name AS customer_name, lower(email) AS email, country,
    read_time(created_at) AS created_at, extracted_at
FROM raw_customer_extracts
