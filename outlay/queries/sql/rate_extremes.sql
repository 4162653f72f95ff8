-- The ten highest entities, the ten lowest entities and the ten lowest functions.
WITH entities AS {{entity_ranking}}, lists AS (
    SELECT 'highest_entities' AS list_name, rate_rank AS place,
        entity_id AS subject_id, entity_name AS subject_name, execution_rate
    FROM entities
    UNION ALL
    SELECT 'lowest_entities',
        row_number() OVER (ORDER BY execution_rate NULLS LAST, entity_id, state, entity_name),
        entity_id, entity_name, execution_rate
    FROM entities
    UNION ALL
    SELECT 'lowest_functions', lowest_rate_rank, function_code, function_name, execution_rate
    FROM {{function_ranking}}
)
SELECT * FROM lists WHERE place <= 10
