-- The spellings that have variants, with the commonest of each family.
WITH spellings AS (
    SELECT column_name, spelling, count(*) AS staged_rows
    FROM $stage_incidents
    UNPIVOT (
        spelling FOR column_name
        IN (primary_crime_type, crime_description, location_description, block_address)
    )
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (family ORDER BY staged_rows DESC, spelling) AS preferred_spelling
FROM spellings
WINDOW family AS (
    PARTITION BY column_name, spelling
        .regexp_replace('[\x00-/:-@\[-`{-\x7f]', '', 'g')
        .translate('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
)
QUALIFY count(*) OVER family > 1
