-- 2024 up to September 30 against the same span of 2023.
SELECT
    crime_category,
    count(*) FILTER (year_number = 2024) AS current_incidents,
    count(*) FILTER (year_number = 2023) AS previous_incidents,
    count(*) FILTER (year_number = 2024 AND arrest_count = 1) AS current_arrests,
    count(*) FILTER (year_number = 2023 AND arrest_count = 1) AS previous_arrests,
    count(*) FILTER (is_current_day) AS report_day_incidents,
    (current_incidents - previous_incidents) / nullif(previous_incidents, 0) AS change_rate
FROM $labelled_facts
WHERE year_number IN (2023, 2024) AND month_number <= 9
GROUP BY crime_category
