-- Each fact row's position, newest incident first.
SELECT
    row_number() OVER (ORDER BY incident_datetime DESC, crime_id, location_key NULLS LAST) AS row_no,
    incident_datetime, crime_id, location_key, incident_key
FROM $fact_incidents
