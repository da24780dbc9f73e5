-- Null, orphaned and unused keys for each dimension of the fact.
WITH
    foreign_keys (column_name, dimension_name) AS (
        VALUES
            ('incident_date_key', 'dim_date'), ('crime_type_key', 'dim_crime_type'),
            ('location_key', 'dim_location'), ('case_key', 'dim_case')
    ),
    used AS (
        FROM (SELECT COLUMNS('_key')::VARCHAR FROM $fact_incidents)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
        JOIN foreign_keys USING (column_name)
    ),
    issued AS (SELECT DISTINCT model_name AS dimension_name, text FROM $tested_cells WHERE is_key),
    met AS (
        SELECT dimension_name, used.column_name AS user, used.text AS wanted, issued.text AS found
        FROM used FULL JOIN issued USING (dimension_name, text)
    )
SELECT
    column_name,
    dimension_name,
    count(met.user) FILTER (wanted IS NULL) AS null_rows,
    count(wanted) FILTER (found IS NULL) AS orphan_rows,
    count(DISTINCT wanted) FILTER (found IS NULL) AS orphan_keys,
    count(found) FILTER (wanted IS NULL) AS unused_keys,
    if(orphan_rows = 0, 'pass', 'fail') AS status
FROM foreign_keys LEFT JOIN met USING (dimension_name)
GROUP BY column_name, dimension_name
