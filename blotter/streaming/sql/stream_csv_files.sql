-- What became of each file's lines.
SELECT
    file_name,
    count(*) FILTER (outcome = 'header') AS header_lines,
    count(*) FILTER (outcome = 'loaded') AS loaded_lines,
    count(*) FILTER (outcome = 'quarantined') AS quarantined_lines,
    min(try_cast(fields[1] AS BIGINT)) FILTER (outcome = 'loaded') AS min_id,
    max(try_cast(fields[1] AS BIGINT)) FILTER (outcome = 'loaded') AS max_id
FROM $judged_csv_lines
GROUP BY file_name
