-- Every raw time and number that is present but unreadable.
SELECT id, column_name, expected_type, raw_value
FROM $typed_rows, LATERAL (
    VALUES
        ('date_text', 'time', date_text, date_read IS NULL),
        ('updated_on', 'time', updated_on, updated_read IS NULL),
        ('year_text', 'number', year_text, year_read IS NULL),
        ('ward', 'number', ward, ward_read IS NULL),
        ('x_coordinate', 'number', x_coordinate, x_read IS NULL),
        ('y_coordinate', 'number', y_coordinate, y_read IS NULL),
        ('latitude', 'number', latitude, latitude_read IS NULL),
        ('longitude', 'number', longitude, longitude_read IS NULL)
) AS cells (column_name, expected_type, raw_value, is_unread)
WHERE raw_value IS NOT NULL AND is_unread
