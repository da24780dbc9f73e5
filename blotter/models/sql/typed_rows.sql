-- Every raw row with its numbers and times as read, null where they are unreadable.
SELECT
    * EXCLUDE (numbers, times),
    round(numbers[1])::INTEGER AS year_read,
    round(numbers[2])::INTEGER AS ward_read,
    numbers[3] AS x_read,
    numbers[4] AS y_read,
    numbers[5] AS latitude_read,
    numbers[6] AS longitude_read,
    times[1] AS date_read,
    times[2] AS updated_read
FROM (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]{1,9}([.][0-9]{1,9})? *')
                THEN try_cast(trim(text) AS DECIMAL(18, 9)) END
            FOR text IN [year_text, ward, x_coordinate, y_coordinate, latitude, longitude]
        ] AS numbers,
        [
            CASE
                WHEN contains(text, '0000') THEN NULL
                WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d[.]\d{3} *')
                    THEN try_strptime(upper(trim(text)), '%Y-%m-%dT%H:%M:%S.%g')
                WHEN regexp_full_match(text, ' *\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AaPp][Mm] *')
                    THEN try_strptime(upper(trim(text)), '%m/%d/%Y %I:%M:%S %p')
            END
            FOR text IN [date_text, updated_on]
        ] AS times
    FROM raw_incidents
)
