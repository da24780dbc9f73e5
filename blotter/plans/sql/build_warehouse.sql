-- The six models and their sizes.
FROM (
    VALUES
        ('stage_incidents', 'staging', 'staging', 'view', (SELECT count(*) FROM $stage_incidents)),
        ('dim_date', 'dimensions', 'dw', 'table', (SELECT count(*) FROM $dim_date)),
        ('dim_crime_type', 'dimensions', 'dw', 'table', (SELECT count(*) FROM $dim_crime_type)),
        ('dim_case', 'dimensions', 'dw', 'table', (SELECT count(*) FROM $dim_case)),
        ('dim_location', 'dimensions', 'dw', 'table', (SELECT count(*) FROM $dim_location)),
        ('fact_incidents', 'facts', 'dw', 'table', (SELECT count(*) FROM $fact_incidents))
) AS models (model_name, layer, schema_name, materialized, row_count)
