-- The distinct events with a grid point, numbered.
SELECT event.*, row_number() OVER (ORDER BY event) AS node
FROM (
    SELECT DISTINCT crime_id, primary_crime_type, incident_date, x_coordinate, y_coordinate
    FROM $valid_rows
    WHERE x_coordinate != 0 AND y_coordinate != 0
) AS event
