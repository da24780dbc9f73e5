-- Each id with the group that shared case numbers tie it into.
WITH
    filings AS MATERIALIZED (
        SELECT DISTINCT crime_id AS node, nullif(case_number, '') AS case_number
        FROM (FROM $stage_incidents UNION ALL BY NAME FROM $staged_deliveries)
    ),
    nodes AS (SELECT DISTINCT node FROM filings),
    links AS MATERIALIZED (
        SELECT one.node, other.node AS neighbor
        FROM filings AS one JOIN filings AS other USING (case_number)
    ),
    members AS MATERIALIZED (FROM $components)
SELECT node AS crime_id, component AS group_id, group_incidents, group_case_numbers
FROM members
JOIN (
    SELECT
        component,
        count(DISTINCT node) AS group_incidents,
        count(DISTINCT case_number) AS group_case_numbers
    FROM members JOIN filings USING (node)
    GROUP BY component
) USING (component)
