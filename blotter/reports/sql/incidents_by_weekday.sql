-- Totals per year and weekday.
SELECT
    year_number, day_of_week_number, day_of_week_short_name, is_weekend,
    count(*) AS calendar_days,
    sum(days.incidents)::BIGINT AS incidents,
    sum(arrests)::BIGINT AS arrests,
    sum(domestic_incidents)::BIGINT AS domestic_incidents,
    avg(days.incidents) AS incidents_per_day
FROM $calendar_day_totals AS days
GROUP BY 1, 2, 3, 4
QUALIFY sum(sum(days.incidents)) OVER (PARTITION BY year_number) > 0
