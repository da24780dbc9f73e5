-- The whole table of current versions just before and just after each batch.
SELECT DISTINCT ON (batch, is_after, crime_id) *
FROM (SELECT DISTINCT batch_no AS batch, unnest([false, true]) AS is_after FROM incident_updates)
JOIN $all_versions ON batch_no IS NULL OR batch_no < batch OR (is_after AND batch_no = batch)
ORDER BY last_updated_at DESC NULLS LAST, load_seq DESC NULLS LAST
