-- The ids whose latest version is valid, per day and district.
SELECT
    incident_date,
    district,
    count(*) AS incidents,
    count(*) FILTER (was_arrest_made) AS arrests,
    count(*) FILTER (is_domestic_violence) AS domestic_incidents
FROM $stream_upsert_incidents
WHERE data_quality_flag = 'VALID'
GROUP BY ALL
