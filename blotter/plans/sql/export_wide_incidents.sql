-- Every fact row with readable labels.
SELECT
    crime_id, incident_datetime, block_address, quarter_name, is_weekend,
    if(crime_type_key IS NULL, NULL, primary_crime_type) AS primary_crime_type,
    crime_category, severity_level, location_category, district_name, beat_name, ward_name,
    case_classification, arrest_count, domestic_violence_count
FROM $labelled_facts
