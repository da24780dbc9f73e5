-- The failures of each declared test.
WITH
    declared (model_name, required) AS (VALUES
        ('stage_incidents', ['crime_id', 'case_number', 'incident_datetime', 'primary_crime_type']),
        ('dim_date', ['date_key', 'calendar_date']),
        ('dim_crime_type', ['crime_type_key', 'iucr_code']),
        ('dim_location', ['location_key']),
        ('dim_case', ['case_key', 'case_number']),
        ('fact_incidents', ['incident_key', 'incident_date_key', 'incident_count'])
    ),
    counts AS (
        SELECT model_name, column_name, is_key, text, count(*) AS rows FROM $tested_cells GROUP BY ALL
        UNION ALL
        SELECT model_name, unnest(required), unnest([true]), NULL, 0 FROM declared
    )
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT model_name, column_name, 'not_null' AS test_type, max(rows) FILTER (text IS NULL) AS failures
    FROM counts
    GROUP BY ALL
    UNION ALL
    SELECT model_name, column_name, 'unique', count(text) FILTER (rows > 1)
    FROM counts
    WHERE is_key
    GROUP BY ALL
    UNION ALL
    SELECT 'stage_incidents', 'data_quality_flag', 'accepted_values', count(*)
    FROM $check_accepted_values
    WHERE column_name = 'data_quality_flag'
    UNION ALL
    SELECT 'fact_incidents', column_name, 'relationships', orphan_rows
    FROM $check_relationships
    WHERE column_name IN ('incident_date_key', 'crime_type_key')
)
