-- Every row ever delivered, with its source.
SELECT source_name, batch_no, load_seq, * EXCLUDE (source_name, batch_no, load_seq, loaded_at)
FROM (
    SELECT 'prior_incidents' AS source_name, * FROM prior_incidents
    UNION ALL BY NAME SELECT 'raw_incidents' AS source_name, * FROM raw_incidents
    UNION ALL BY NAME SELECT 'incident_updates' AS source_name, * FROM incident_updates
)
