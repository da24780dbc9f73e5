-- The CSV lines that don't load, each with the first thing that is wrong with it.
SELECT
    file_name,
    line_no,
    CASE
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN regexp_matches(line_text, '[\r\n]') THEN 'line_break'
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN 'broken_quoting'
        WHEN len(fields) != 21 THEN 'wrong_field_count'
        WHEN lower(fields[1]) IN ('id', chr(65279) || 'id') THEN 'repeated_header'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'bad_id'
        ELSE 'bad_boolean'
    END AS reason,
    line_text
FROM $judged_csv_lines
WHERE outcome = 'quarantined'
