-- The fact row of each id's current version, at its lowest location key.
SELECT
    incident_key, crime_id, incident_date_key, crime_type_key, min(location_key) AS location_key,
    case_key, case_number, block_address, incident_datetime, incident_date, incident_year,
    incident_count, arrest_count, domestic_violence_count, latitude, longitude, last_updated_at
FROM $labelled_facts AS fact
WHERE EXISTS (
    FROM $current_versions AS current
    WHERE current.crime_id = fact.crime_id
        AND current IS NOT DISTINCT FROM cast_to_type(fact, current)
)
GROUP BY ALL
