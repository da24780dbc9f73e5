-- Each staged row with each rule that it breaks.
SELECT rule_name, crime_id, case_number, incident_datetime
FROM $stage_incidents, LATERAL (
    VALUES
        ('year_mismatch', year(incident_date) != incident_year),
        ('updated_before_incident', last_updated_at < incident_datetime),
        ('outside_calendar', incident_date < DATE '2010-01-01' OR incident_date > DATE '2030-12-30'),
        ('half_coordinates', ((latitude != 0) IS TRUE) != ((longitude != 0) IS TRUE))
) AS rules (rule_name, is_broken)
WHERE is_broken
