-- Every entity's ranks within each function.
SELECT fiscal_year, institution, entity_id, state, population, function_code, function_name,
    execution_rate, rate_rank, paid_per_capita, per_capita_rank, cohort_size
FROM {{ranked_cells}}
