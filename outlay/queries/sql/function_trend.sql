-- Overall execution of the priority functions per complete year.
WITH totals AS (
    SELECT fiscal_year, function_name,
        count(DISTINCT entity_id) AS entities,
        sum(population)::BIGINT AS population_base,
        sum(committed) AS committed,
        sum(paid) AS paid
    FROM {{function_execution}}
    WHERE NOT is_partial_year AND function_name IN ('Saúde', 'Educação')
    GROUP BY ALL
)
SELECT *,
    paid::DOUBLE / nullif(committed, 0)::DOUBLE AS execution_rate,
    execution_rate * 100 AS execution_pct,
    paid::DOUBLE / nullif(population_base, 0) AS paid_per_capita
FROM totals
