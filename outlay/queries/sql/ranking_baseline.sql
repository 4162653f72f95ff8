-- Each ranked entity beside the median and minimum percentage of all.
SELECT entity_name, state, entity_id, execution_pct,
    median(execution_pct) OVER () AS median_pct,
    min(execution_pct) OVER () AS min_pct,
    entity_id = '0000007' AS is_focus
FROM {{entity_ranking}}
