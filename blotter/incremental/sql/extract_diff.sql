-- The ids whose current version differs between the two extracts.
WITH
    sides AS (
        SELECT false AS is_new, * FROM (WITH raw_incidents AS (FROM prior_incidents) FROM $current_versions)
        UNION ALL
        SELECT true AS is_new, * FROM $current_versions
    ),
    texts AS (
        SELECT is_new, crime_id,
            COLUMNS(* EXCLUDE (is_new, crime_id, incident_date, data_quality_flag))::VARCHAR
        FROM sides
    ),
    cells AS (
        SELECT crime_id, name, bool_or(is_new) AS in_new, bool_or(NOT is_new) AS in_old,
            count(DISTINCT [text]) > 1 AS differs
        FROM texts UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (is_new, crime_id))))
        GROUP BY ALL
    )
SELECT
    crime_id,
    CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change_type,
    string_agg(name, ',' ORDER BY name) FILTER (differs) AS changed_columns,
    bool_and(name != 'last_updated_at') FILTER (differs) AS silent_change
FROM cells
GROUP BY crime_id, in_old, in_new
HAVING in_old != in_new OR bool_or(differs)
