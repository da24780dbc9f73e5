-- The events that were filed under several ids.
SELECT
    block_address, iucr_code, incident_datetime,
    count(DISTINCT crime_id) AS incidents,
    min(crime_id) AS first_crime_id,
    count(DISTINCT case_number) AS case_numbers
FROM $valid_rows
WHERE block_address IS NOT NULL AND iucr_code IS NOT NULL
GROUP BY ALL
HAVING incidents > 1
