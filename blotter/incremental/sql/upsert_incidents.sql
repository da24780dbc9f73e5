-- Each id's current version after all deliveries.
SELECT DISTINCT ON (crime_id) * EXCLUDE (load_seq, batch_no, loaded_at)
FROM $all_versions
ORDER BY last_updated_at DESC NULLS LAST, load_seq DESC NULLS LAST
