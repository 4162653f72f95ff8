-- The focus entity's ranks in the priority functions.
SELECT fiscal_year, entity_name, function_name,
    execution_pct, rate_rank, paid_per_capita, per_capita_rank, cohort_size
FROM {{ranked_cells}}
WHERE entity_id = '0000007' AND function_name IN ('Saúde', 'Educação')
ORDER BY function_name
