-- The focus entity against its peers' medians in the priority functions.
WITH compared AS (
    SELECT * FROM {{function_execution}}
    WHERE NOT is_partial_year AND entity_id = '0000007' AND function_name IN ('Saúde', 'Educação')
)
SELECT fiscal_year, entity_name, state, function_name, committed, paid,
    execution_pct, peer_median_pct, rate_gap_points,
    paid_per_capita, peer_median_per_capita, per_capita_gap
FROM {{cells_with_peer_medians}}
ORDER BY function_name, fiscal_year
