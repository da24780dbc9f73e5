-- The staged rows. Columns beyond the raw ones, such as those of a delivery, come first.
SELECT
    COLUMNS('^(load_seq|batch_no|loaded_at|crime_id)\z'),
    case_number,
    date_read AS incident_datetime,
    year_read AS incident_year,
    date_read::DATE AS incident_date,
    iucr AS iucr_code,
    primary_type AS primary_crime_type,
    description AS crime_description,
    fbi_code,
    block AS block_address,
    location_description,
    beat,
    district,
    ward_read AS ward,
    community_area,
    x_read AS x_coordinate,
    y_read AS y_coordinate,
    latitude_read AS latitude,
    longitude_read AS longitude,
    arrest AS was_arrest_made,
    domestic AS is_domestic_violence,
    updated_read AS last_updated_at,
    CASE
        WHEN date_text IS NULL THEN 'MISSING_DATE'
        WHEN primary_type IS NULL THEN 'MISSING_CRIME_TYPE'
        WHEN location_description IS NULL THEN 'MISSING_LOCATION'
        ELSE 'VALID'
    END AS data_quality_flag
FROM (SELECT *, id AS crime_id FROM $typed_rows)
WHERE id IS NOT NULL AND year_read >= 2015 AND (date_text IS NULL) = (date_read IS NULL)
