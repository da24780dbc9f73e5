-- The raw rows of the CSV lines that load.
SELECT
    fields[1]::BIGINT AS id, fields[2] AS case_number, fields[3] AS date_text,
    fields[4] AS year_text, fields[5] AS iucr, fields[6] AS primary_type, fields[7] AS description,
    fields[8] AS fbi_code, fields[9] AS block, fields[10] AS location_description,
    fields[11] AS beat, fields[12] AS district, fields[13] AS ward, fields[14] AS community_area,
    fields[15] AS x_coordinate, fields[16] AS y_coordinate, fields[17] AS latitude,
    fields[18] AS longitude, fields[19]::BOOLEAN AS arrest, fields[20]::BOOLEAN AS domestic,
    fields[21] AS updated_on
FROM $judged_csv_lines
WHERE outcome = 'loaded'
