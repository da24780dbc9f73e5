-- Each id's current version in an extract.
FROM $stage_incidents
QUALIFY row_number() OVER (
    PARTITION BY crime_id
    ORDER BY
        last_updated_at DESC, case_number DESC, incident_datetime DESC, incident_year DESC,
        iucr_code DESC, primary_crime_type DESC, crime_description DESC, fbi_code DESC,
        block_address DESC, location_description DESC, beat DESC, district DESC, ward DESC,
        community_area DESC, x_coordinate DESC, y_coordinate DESC, latitude DESC, longitude DESC,
        was_arrest_made DESC, is_domestic_violence DESC
) = 1
