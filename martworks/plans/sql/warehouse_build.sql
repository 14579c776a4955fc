WITH needs (relation, needed) AS (
    VALUES
        ('dim_customers', 'stg_customers'), ('dim_customers', 'stg_orders'),
        ('fct_daily_sales', 'stg_orders'), ('fct_daily_sales', 'stg_order_items'),
        ('customers_snapshot', 'stg_customers')
),
failed AS (SELECT relation, count(*) AS checks FROM contract_report WHERE failures > 0
    GROUP BY ALL),
skipped AS (SELECT DISTINCT relation, true AS is_skipped FROM needs
    WHERE needed IN (SELECT relation FROM failed))
SELECT
    relation,
    CASE WHEN is_skipped THEN 'skipped' WHEN checks > 0 THEN 'failed' ELSE 'ok' END AS status,
    if(is_skipped, NULL, coalesce(checks, 0))::INT AS failed_checks,
    if(is_skipped, NULL, row_count) AS row_count
FROM relation_sizes LEFT JOIN failed USING (relation) LEFT JOIN skipped USING (relation)
