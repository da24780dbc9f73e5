-- The runs of at least two incidents on a block without a gap of more than 48 hours.
WITH
    events AS (
        SELECT DISTINCT block_address, incident_datetime AS time, crime_id
        FROM $staged_deliveries
        WHERE data_quality_flag = 'VALID' AND block_address IS NOT NULL
    ),
    gaps AS (
        SELECT *, time > lag(time) OVER in_time + INTERVAL 48 HOURS AS starts_anew
        FROM events
        WINDOW in_time AS (PARTITION BY block_address ORDER BY time)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY block_address ORDER BY time) AS burst
        FROM gaps
    )
SELECT
    block_address,
    min(time) AS burst_start,
    max(time) AS burst_end,
    count(*) AS events,
    count(DISTINCT crime_id) AS incidents
FROM numbered
GROUP BY block_address, burst
HAVING incidents > 1
