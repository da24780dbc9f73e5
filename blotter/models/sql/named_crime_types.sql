-- The crime types that have a category of their own, with their severity.
FROM (
    VALUES
        ('HOMICIDE', 'Violent Crime', 'High Severity'),
        ('ASSAULT', 'Violent Crime', 'Medium Severity'),
        ('BATTERY', 'Violent Crime', 'Medium Severity'),
        ('CRIMINAL SEXUAL ASSAULT', 'Violent Crime', 'High Severity'),
        ('BURGLARY', 'Property Crime', 'Medium Severity'),
        ('THEFT', 'Property Crime', 'Low Severity'),
        ('MOTOR VEHICLE THEFT', 'Property Crime', 'Low Severity'),
        ('ROBBERY', 'Property Crime', 'Medium Severity'),
        ('NARCOTICS', 'Drug Related', 'Low Severity'),
        ('OTHER NARCOTIC VIOLATION', 'Drug Related', 'Low Severity'),
        ('PUBLIC PEACE VIOLATION', 'Public Order', 'Low Severity'),
        ('DISORDERLY CONDUCT', 'Public Order', 'Low Severity')
) AS named (primary_crime_type, crime_category, severity_level)
