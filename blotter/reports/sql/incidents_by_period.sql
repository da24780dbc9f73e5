-- Totals per month, quarter and year.
SELECT
    period.*,
    count(*) AS incidents,
    sum(arrest_count)::BIGINT AS arrests,
    sum(domestic_violence_count)::BIGINT AS domestic_incidents,
    avg(arrest_count) AS arrest_rate
FROM $labelled_facts AS fact, LATERAL (
    VALUES
        (month_year_name, 'month', fact.year_number, fact.quarter_number, fact.month_number),
        (quarter_name, 'quarter', fact.year_number, fact.quarter_number, NULL),
        (year_name, 'year', fact.year_number, NULL, NULL)
) AS period (period_name, period_level, year_number, quarter_number, month_number)
WHERE date_key IS NOT NULL
GROUP BY ALL
