-- The incident fact.
SELECT
    incident_key, crime_id, incident_date_key, crime_type_key, location_key, case_key, case_number,
    block_address, incident_datetime, incident_date, incident_year, incident_count, arrest_count,
    domestic_violence_count, latitude, longitude, last_updated_at
FROM $labelled_facts
