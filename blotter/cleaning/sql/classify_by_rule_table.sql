-- Every staged row with the first rule that its offense and its place match.
WITH
    staged AS (FROM $stage_incidents),
    texts AS (
        SELECT 'primary_type' AS target_column, primary_crime_type AS text FROM staged
        UNION SELECT 'location_description', location_description FROM staged
    ),
    winners AS (
        SELECT DISTINCT ON (target_column, text) target_column, text, rule_id, rule_label
        FROM texts JOIN category_rules USING (target_column)
        WHERE rule_label IS NOT NULL AND CASE match_kind
            WHEN 'equals' THEN text = match_text
            WHEN 'contains' THEN contains(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                translate(match_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            )
        END
        ORDER BY rule_rank NULLS LAST, rule_id
    )
SELECT
    crime_id, primary_crime_type, location_description,
    kind.rule_id AS type_rule_id,
    ifnull(kind.rule_label, 'Other') AS type_label,
    place.rule_id AS place_rule_id,
    ifnull(place.rule_label, 'Other') AS place_label
FROM staged
LEFT JOIN (FROM winners WHERE target_column = 'primary_type') AS kind
    ON kind.text = primary_crime_type
LEFT JOIN (FROM winners WHERE target_column = 'location_description') AS place
    ON place.text = location_description
