-- The distinct locations of the staged rows, with stand-ins for missing values.
SELECT DISTINCT
    ifnull(COLUMNS(['beat', 'district', 'ward', 'community_area'])::VARCHAR, '-1') AS '\0',
    ifnull(location_description, 'Unknown') AS location_description,
    ifnull(COLUMNS(['latitude', 'longitude']), 0)::DECIMAL(18, 9) AS '\0',
    ifnull(COLUMNS(['x_coordinate', 'y_coordinate']), 0)::DECIMAL(18, 9) AS '\0'
FROM $stage_incidents
