-- The focus entity's amounts and ranks in each of its functions.
SELECT fiscal_year, entity_name, state, entity_id, function_code, function_name, committed, paid,
    execution_pct, rate_rank, paid_per_capita, per_capita_rank, cohort_size
FROM {{ranked_cells}}
WHERE entity_id = '0000007'
ORDER BY function_code
