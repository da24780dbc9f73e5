-- The earlier extract's staged rows with the years 2021 to 2023 from the current one.
FROM $stage_incidents WHERE incident_year BETWEEN 2021 AND 2023
UNION ALL
FROM $staged_prior WHERE incident_year NOT BETWEEN 2021 AND 2023
