-- The crime types and an 'Unknown' row, each with its valid rows.
WITH valid AS (FROM $valid_rows)
SELECT offense.* EXCLUDE (fbi_code), count(crime_id) AS incidents
FROM $dim_crime_type AS offense
LEFT JOIN valid USING (iucr_code, primary_crime_type, crime_description)
GROUP BY ALL
UNION ALL
SELECT '-1', NULL, NULL, NULL, 'Unknown', 'Unknown', count(*)
FROM valid
WHERE iucr_code IS NULL OR crime_description IS NULL
