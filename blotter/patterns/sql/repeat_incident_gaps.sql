-- Each event on a block with the one before it and the events of the 30 days before.
SELECT
    *,
    lag(crime_id) OVER in_order AS previous_crime_id,
    date_diff('millisecond', lag(incident_datetime) OVER in_order, incident_datetime) // 1000
        AS gap_seconds,
    count(*) OVER (
        PARTITION BY block_address ORDER BY incident_datetime
        RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS events_30_days
FROM (SELECT DISTINCT block_address, incident_datetime, crime_id FROM $valid_rows)
WHERE block_address IS NOT NULL
WINDOW in_order AS (PARTITION BY block_address ORDER BY incident_datetime, crime_id)
