-- The violent crimes of 2023 at residential places without an arrest.
SELECT
    crime_id, case_number, incident_datetime, block_address, primary_crime_type,
    location_description, district_name, domestic_violence_count
FROM $labelled_facts
WHERE year_number = 2023
    AND crime_category = 'Violent Crime'
    AND location_category = 'Residential'
    AND arrest_count = 0
