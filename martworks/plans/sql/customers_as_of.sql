SELECT * EXCLUDE (created_at) FROM customers_snapshot
WHERE valid_from <= TIMESTAMP '2026-05-01' AND coalesce(valid_to > TIMESTAMP '2026-05-01', true)
