-- Each id's successive case states and when they held.
WITH
    moments AS (
        SELECT DISTINCT ON (crime_id, last_updated_at)
            crime_id,
            last_updated_at AS valid_from,
            struct_pack(case_number, primary_crime_type, was_arrest_made, is_domestic_violence) AS state
        FROM (
            SELECT 1 AS source, * FROM $staged_prior
            UNION ALL BY NAME SELECT 2 AS source, * FROM $stage_incidents
            UNION ALL BY NAME SELECT 3 AS source, * FROM $staged_deliveries
        )
        WHERE last_updated_at IS NOT NULL
        ORDER BY
            source DESC, load_seq DESC, case_number DESC, primary_crime_type DESC,
            was_arrest_made DESC, is_domestic_violence DESC
    ),
    starts AS (
        FROM moments
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY crime_id ORDER BY valid_from)
    )
SELECT
    crime_id,
    (row_number() OVER in_time)::INTEGER AS version_no,
    state.*,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY crime_id ORDER BY valid_from)
