WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY extracted_at) AS number FROM extracts),
pairs AS (
    SELECT
        coalesce(new.number, old.number + 1) AS number,
        CASE WHEN old.number IS NULL THEN 'c' WHEN new.number IS NULL THEN 'd' ELSE 'u' END AS op,
        if(op = 'd', old, new) AS account,
        concat_ws(
            ',',
            if(new.customer_name IS DISTINCT FROM old.customer_name, 'customer_name', NULL),
            if(new.email IS DISTINCT FROM old.email, 'email', NULL),
            if(new.country IS DISTINCT FROM old.country, 'country', NULL)
        ) AS differing
    FROM numbered new
    FULL JOIN numbered old ON new.customer_id = old.customer_id AND new.number = old.number + 1
)
SELECT account.customer_id, extracted_at, op, account.customer_name, account.email, account.country,
    if(op = 'u', differing, NULL) AS changed_columns
FROM pairs JOIN (SELECT DISTINCT number, extracted_at FROM numbered) USING (number)
WHERE op <> 'u' OR differing <> ''
