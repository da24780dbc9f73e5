-- The first violent delivery of each id that the extract doesn't know as violent.
WITH violent AS (
    FROM (FROM $stage_incidents UNION ALL BY NAME FROM $staged_deliveries)
    JOIN $named_crime_types USING (primary_crime_type)
    WHERE data_quality_flag = 'VALID' AND crime_category = 'Violent Crime'
)
SELECT
    crime_id, load_seq, loaded_at, incident_datetime, primary_crime_type, block_address,
    severity_level, EXISTS (FROM raw_incidents WHERE id = crime_id) AS reclassified
FROM (SELECT DISTINCT ON (crime_id) * FROM violent ORDER BY load_seq NULLS FIRST)
WHERE load_seq IS NOT NULL
