-- The 100,000 greatest raw rows.
FROM raw_incidents ORDER BY ALL DESC NULLS LAST LIMIT 100000
