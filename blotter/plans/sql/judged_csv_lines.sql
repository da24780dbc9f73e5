-- Every CSV line with its fields, unquoted, and what becomes of it.
WITH split AS (
    SELECT
        *,
        [
            nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS fields
    FROM csv_lines
)
SELECT
    *,
    CASE
        WHEN line_no = 1 THEN 'header'
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){21}')
            AND NOT regexp_matches(line_text, '[\r\n]')
            AND regexp_full_match(ifnull(fields[1], '0'), '[0-9]{1,18}')
            AND lower(ifnull(fields[19], 'true')) IN ('true', 'false')
            AND lower(ifnull(fields[20], 'true')) IN ('true', 'false')
            THEN 'loaded'
        ELSE 'quarantined'
    END AS outcome
FROM split
