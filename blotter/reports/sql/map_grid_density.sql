-- Incidents per year and map cell, with the leading crime type.
WITH types AS (
    SELECT
        incident_year,
        floor(latitude::DECIMAL(30, 9) * 200)::BIGINT AS cell_row,
        floor(longitude::DECIMAL(30, 9) * 200)::BIGINT AS cell_column,
        primary_crime_type,
        count(*) AS rows,
        count(*) FILTER (was_arrest_made) AS arrested
    FROM $valid_rows
    WHERE latitude != 0 AND longitude != 0
    GROUP BY ALL
)
SELECT
    incident_year, cell_row, cell_column,
    sum(rows)::BIGINT AS incidents,
    sum(arrested)::BIGINT AS arrests,
    first(primary_crime_type ORDER BY rows DESC, primary_crime_type) AS top_crime_type,
    max(rows) AS top_type_incidents
FROM types
GROUP BY ALL
