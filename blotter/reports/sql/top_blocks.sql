-- The ten blocks with the most fact rows.
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, block_address))::INTEGER AS block_rank,
    block_address,
    count(*) AS incidents,
    sum(arrest_count)::BIGINT AS arrests,
    sum(domestic_violence_count)::BIGINT AS domestic_incidents,
    count(DISTINCT crime_id) AS distinct_incidents,
    max(incident_datetime) AS latest_incident
FROM $fact_incidents
WHERE block_address IS NOT NULL
GROUP BY block_address
QUALIFY block_rank <= 10
