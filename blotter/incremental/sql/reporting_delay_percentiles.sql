-- Percentiles of the days until a new incident is first delivered.
WITH firsts AS (
    SELECT DISTINCT ON (crime_id) primary_crime_type, (loaded_at::DATE - incident_date)::INTEGER AS days
    FROM $staged_deliveries ANTI JOIN raw_incidents ON id = crime_id
    WHERE data_quality_flag = 'VALID'
    ORDER BY load_seq
)
SELECT
    primary_crime_type,
    count(*) AS incidents,
    list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS p50_days,
    list(days ORDER BY days)[(90 * count(*) + 99) // 100] AS p90_days,
    list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_days,
    max(days) AS max_days
FROM firsts
GROUP BY primary_crime_type
