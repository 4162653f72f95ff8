-- The focus entity's figures, peer medians and ranks in the priority functions.
WITH compared AS (
    SELECT * FROM {{ranked_cells}}
    WHERE entity_id = '0000007' AND function_name IN ('Saúde', 'Educação')
)
SELECT list_position(['Saúde', 'Educação'], function_name)::BIGINT AS display_order,
    fiscal_year, entity_name, state, function_name, committed, paid,
    execution_pct, peer_median_pct, rate_gap_points,
    paid_per_capita, peer_median_per_capita, per_capita_gap,
    rate_rank, per_capita_rank, cohort_size
FROM {{cells_with_peer_medians}}
ORDER BY display_order
