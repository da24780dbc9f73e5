-- The age of each source's newest change on 2025-07-01.
WITH
    delivered AS (FROM $stack_deliveries),
    typed AS (WITH raw_incidents AS (FROM delivered) FROM $typed_rows)
SELECT
    source_name,
    count(typed.source_name) AS row_count,
    row_count - count(updated_read) AS undated_rows,
    count(*) FILTER (updated_read > TIMESTAMP '2025-07-01') AS future_rows,
    max(updated_read) FILTER (updated_read <= TIMESTAMP '2025-07-01') AS newest_update,
    (DATE '2025-07-01' - newest_update::DATE)::INTEGER AS age_days,
    CASE
        WHEN age_days IS NULL OR age_days > 365 THEN 'error' WHEN age_days > 7 THEN 'warn' ELSE 'pass'
    END AS status
FROM unnest(['raw_incidents', 'prior_incidents', 'incident_updates']) AS sources (source_name)
LEFT JOIN typed USING (source_name)
GROUP BY source_name
