-- The current extract's fact with keys from the earlier extract's dimensions.
WITH
    old_types AS (WITH raw_incidents AS (FROM prior_incidents) FROM $dim_crime_type),
    old_places AS (WITH raw_incidents AS (FROM prior_incidents) FROM $dim_location)
SELECT
    md5(crime_id::VARCHAR) AS incident_key,
    crime_id,
    strftime(incident_date, '%Y%m%d')::INTEGER AS incident_date_key,
    crime_type_key,
    location_key,
    if(crime_id IN (SELECT crime_id FROM $staged_prior), incident_key, NULL) AS case_key,
    case_number, block_address, incident_datetime, incident_date, incident_year,
    1 AS incident_count,
    ifnull(was_arrest_made::INTEGER, 0) AS arrest_count,
    ifnull(is_domestic_violence::INTEGER, 0) AS domestic_violence_count,
    incident.latitude, incident.longitude, last_updated_at
FROM $valid_rows AS incident
LEFT JOIN old_types USING (iucr_code, primary_crime_type, crime_description)
LEFT JOIN old_places AS place
    ON [place.beat, place.district, place.ward, place.community_area] = [
        ifnull(code, '-1')
        FOR code IN [incident.beat, incident.district, incident.ward::VARCHAR, incident.community_area]
    ]
    AND place.location_description = incident.location_description
    AND [ifnull(axis, 0) FOR axis IN [place.latitude, place.longitude]]
        = [ifnull(axis, 0) FOR axis IN [incident.latitude, incident.longitude]]
