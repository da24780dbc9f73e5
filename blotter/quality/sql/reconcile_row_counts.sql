-- What becomes of the raw rows.
WITH
    fates AS (
        SELECT
            CASE
                WHEN id IS NULL THEN 1
                WHEN year_read IS NULL THEN 2
                WHEN year_read < 2015 THEN 3
                WHEN date_text IS NOT NULL AND date_read IS NULL THEN 4
                WHEN (date_text || primary_type || location_description) IS NULL THEN 5
                ELSE 6
            END AS fate
        FROM $typed_rows
    ),
    counts AS (
        SELECT
            count(*) AS raw_rows,
            count(*) FILTER (fate = 1) AS no_id,
            count(*) FILTER (fate = 2) AS no_year,
            count(*) FILTER (fate = 3) AS before_2015,
            count(*) FILTER (fate = 4) AS unreadable_date,
            count(*) FILTER (fate = 5) AS not_valid,
            count(*) FILTER (fate = 6) AS valid_rows,
            count(*) FILTER (fate >= 5) AS staged_rows,
            (SELECT count(*) FROM $fact_incidents) AS fact_rows
        FROM fates
    )
SELECT *, fact_rows - valid_rows AS extra_fact_rows FROM counts
