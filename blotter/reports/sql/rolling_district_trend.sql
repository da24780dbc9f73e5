-- Each district's days with moving averages.
WITH
    dated AS (
        FROM $valid_rows WHERE incident_date BETWEEN DATE '2010-01-01' AND DATE '2030-12-30'
    ),
    days AS (
        SELECT unnest(generate_series(min(incident_date), max(incident_date), INTERVAL 1 DAY))::DATE
            AS calendar_date
        FROM dated
    ),
    counts AS (
        SELECT grid.district, calendar_date, count(crime_id) AS incidents
        FROM (FROM (SELECT DISTINCT district FROM dated), days) AS grid
        LEFT JOIN dated
            ON dated.district IS NOT DISTINCT FROM grid.district AND incident_date = calendar_date
        GROUP BY ALL
    )
SELECT
    *,
    if(count(*) OVER short = 7, avg(incidents) OVER short, NULL) AS average_7_days,
    if(count(*) OVER long = 28, avg(incidents) OVER long, NULL) AS average_28_days
FROM counts
WINDOW
    short AS (PARTITION BY district ORDER BY calendar_date ROWS 6 PRECEDING),
    long AS (PARTITION BY district ORDER BY calendar_date ROWS 27 PRECEDING)
