SELECT relation, row_count, (count(*) FILTER (failures > 0))::INT AS failed_checks
FROM relation_sizes LEFT JOIN contract_report USING (relation)
GROUP BY ALL
