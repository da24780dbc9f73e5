-- Totals for each hour of the week.
SELECT
    day::INTEGER AS day_of_week_number,
    hour::INTEGER AS hour_of_day,
    count(crime_id) AS incidents,
    count(*) FILTER (was_arrest_made) AS arrests,
    count(*) FILTER (is_domestic_violence) AS domestic_incidents,
    count(crime_id) / nullif(sum(count(crime_id)) OVER (), 0) AS share_of_incidents
FROM (FROM range(7) AS days (day), range(24) AS hours (hour))
LEFT JOIN $valid_rows ON dayofweek(incident_datetime) = day AND hour(incident_datetime) = hour
GROUP BY day, hour
