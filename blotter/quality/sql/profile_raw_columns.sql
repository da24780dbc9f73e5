-- A profile of each raw column, taken as text.
WITH counts AS (
    SELECT column_name, text, count(*) AS rows
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_incidents)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, 0 FROM (DESCRIBE raw_incidents)
)
SELECT
    column_name,
    ifnull(max(rows) FILTER (text IS NULL), 0) AS null_count,
    ifnull(max(rows) FILTER (text = ''), 0) AS empty_count,
    count(text) AS distinct_count,
    max(length(text))::INTEGER AS max_length,
    any_value(text ORDER BY rows DESC, text) AS top_value,
    ifnull(max(rows) FILTER (text IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY column_name
