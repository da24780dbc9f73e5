-- Every fact row with its keys, its staged values and the labels of all four dimensions.
SELECT
    incident.*,
    md5(incident.crime_id::VARCHAR) AS incident_key,
    strftime(incident.incident_date, '%Y%m%d')::INTEGER AS incident_date_key,
    1 AS incident_count,
    ifnull(incident.was_arrest_made::INTEGER, 0) AS arrest_count,
    ifnull(incident.is_domestic_violence::INTEGER, 0) AS domestic_violence_count,
    crime_type_key, crime_category, severity_level,
    case_key, case_classification,
    location_key, location_category, beat_name, district_name, ward_name,
    calendar.*
FROM $valid_rows AS incident
LEFT JOIN $dim_crime_type USING (iucr_code, primary_crime_type, crime_description)
LEFT JOIN $dim_date AS calendar ON calendar_date = incident_date
LEFT JOIN $dim_case AS state
    ON state.crime_id = incident.crime_id
    AND state.data_quality_flag = incident.data_quality_flag
    AND state.case_number IS NOT DISTINCT FROM incident.case_number
    AND state.was_arrest_made IS NOT DISTINCT FROM incident.was_arrest_made
    AND state.is_domestic_violence IS NOT DISTINCT FROM incident.is_domestic_violence
LEFT JOIN $dim_location AS place
    ON [place.beat, place.district, place.ward, place.community_area] = [
        ifnull(code, '-1')
        FOR code IN [incident.beat, incident.district, incident.ward::VARCHAR, incident.community_area]
    ]
    AND place.location_description = incident.location_description
    AND [ifnull(axis, 0) FOR axis IN [place.latitude, place.longitude]]
        = [ifnull(axis, 0) FOR axis IN [incident.latitude, incident.longitude]]
