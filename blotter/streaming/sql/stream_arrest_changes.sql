-- The deliveries that change an arrest flag, found by taking each id's rows one at a time.
WITH RECURSIVE
    steps AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY load_seq NULLS FIRST) AS step
        FROM $all_versions
    ),
    walk (crime_id, step, held_at, held_arrest, arrest_before, is_change) AS (
        SELECT crime_id, step, last_updated_at, was_arrest_made, NULL::BOOLEAN, false
        FROM steps WHERE step = 1
        UNION ALL
        SELECT
            crime_id, step,
            if(is_accepted, last_updated_at, held_at),
            if(is_accepted, was_arrest_made, held_arrest),
            held_arrest,
            is_accepted AND was_arrest_made IS DISTINCT FROM held_arrest
        FROM (
            SELECT steps.*, held_at, held_arrest,
                ifnull(last_updated_at, '-infinity') >= ifnull(held_at, '-infinity') AS is_accepted
            FROM walk JOIN steps ON steps.crime_id = walk.crime_id AND steps.step = walk.step + 1
        )
    )
SELECT load_seq, crime_id, last_updated_at, arrest_before, was_arrest_made AS arrest_after
FROM walk JOIN steps USING (crime_id, step)
WHERE is_change
