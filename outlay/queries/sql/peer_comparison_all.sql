-- Every cell of the complete years against the medians of all other entities.
WITH compared AS (SELECT * FROM {{function_execution}} WHERE NOT is_partial_year)
SELECT fiscal_year, institution, entity_id, state, population, function_code, function_name,
    execution_pct, peer_median_pct, rate_gap_points,
    paid_per_capita, peer_median_per_capita, per_capita_gap
FROM {{cells_with_peer_medians}}
