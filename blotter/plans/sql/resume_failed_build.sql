-- What readers find around a rebuild that stops in the location dimension.
SELECT
    model_name,
    earlier.row_count AS rows_before,
    if(rebuilt_on_restart, earlier.row_count, later.row_count) AS rows_at_stop,
    later.row_count AS rows_after,
    rebuilt_on_restart
FROM (WITH raw_incidents AS (FROM prior_incidents) FROM $build_warehouse) AS earlier
JOIN (
    SELECT *, model_name IN ('dim_location', 'fact_incidents') AS rebuilt_on_restart
    FROM $build_warehouse
) AS later USING (model_name)
