-- Incidents per ward and year, one column per crime category.
SELECT
    ward,
    incident_year,
    count(*) FILTER (crime_category = 'Violent Crime') AS violent_crime,
    count(*) FILTER (crime_category = 'Property Crime') AS property_crime,
    count(*) FILTER (crime_category = 'Drug Related') AS drug_related,
    count(*) FILTER (crime_category = 'Public Order') AS public_order,
    count(*) FILTER (crime_category IS NULL) AS other_crime,
    count(*) AS incidents
FROM $valid_rows LEFT JOIN $named_crime_types USING (primary_crime_type)
GROUP BY ALL
