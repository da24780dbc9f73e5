-- The quality flags and crime types outside their lists.
WITH staged AS (FROM $stage_incidents)
SELECT 'data_quality_flag' AS column_name, data_quality_flag AS found_value, count(*) AS occurrences
FROM staged
WHERE data_quality_flag NOT IN ('VALID', 'MISSING_DATE', 'MISSING_CRIME_TYPE', 'MISSING_LOCATION')
GROUP BY ALL
UNION ALL
SELECT 'primary_crime_type', primary_crime_type, count(*)
FROM staged
WHERE primary_crime_type NOT IN (SELECT primary_crime_type FROM $named_crime_types)
GROUP BY ALL
