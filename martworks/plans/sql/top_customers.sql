SELECT
    row_number() OVER (
        ORDER BY lifetime_spend DESC, customer_id, customer_name NULLS LAST, country NULLS LAST
    )::INT AS position,
    * EXCLUDE (email, registered_at)
FROM dim_customers
QUALIFY position <= 5
