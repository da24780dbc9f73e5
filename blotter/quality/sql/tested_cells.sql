-- Every value, as text, of the columns that must not be null.
WITH
    staged AS (FROM $stage_incidents),
    fact AS (FROM $fact_incidents)
SELECT 'stage_incidents' AS model_name,
    unnest(['crime_id', 'case_number', 'incident_datetime', 'primary_crime_type']) AS column_name,
    unnest([crime_id::VARCHAR, case_number, incident_datetime::VARCHAR, primary_crime_type]) AS text,
    unnest([true]) AS is_key, crime_id, case_number
FROM staged
UNION ALL
SELECT 'dim_date', unnest(['date_key', 'calendar_date']),
    unnest([date_key::VARCHAR, calendar_date::VARCHAR]), unnest([true]), NULL, NULL
FROM $dim_date
UNION ALL
SELECT 'dim_crime_type', unnest(['crime_type_key', 'iucr_code']),
    unnest([crime_type_key, iucr_code]), unnest([true]), NULL, NULL
FROM $dim_crime_type
UNION ALL
SELECT 'dim_location', 'location_key', location_key::VARCHAR, true, NULL, NULL
FROM $dim_location
UNION ALL
SELECT 'dim_case', unnest(['case_key', 'case_number']),
    unnest([case_key, case_number]), unnest([true]), crime_id, case_number
FROM $dim_case
UNION ALL
SELECT 'fact_incidents', unnest(['incident_key', 'incident_date_key', 'incident_count']),
    unnest([incident_key, incident_date_key::VARCHAR, incident_count::VARCHAR]), unnest([true]),
    crime_id, case_number
FROM fact
