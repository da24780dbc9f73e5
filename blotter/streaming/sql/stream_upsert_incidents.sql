-- Each delivered id's latest version.
SELECT DISTINCT ON (crime_id) * EXCLUDE (load_seq, batch_no, loaded_at), load_seq
FROM $staged_deliveries
ORDER BY last_updated_at DESC NULLS LAST, load_seq DESC
