-- Functions numbered from the lowest execution rate of the reference year.
WITH totals AS (
    SELECT function_code, function_name,
        count(DISTINCT entity_id) AS entities,
        sum(population)::BIGINT AS population_base,
        sum(committed) AS committed,
        sum(paid) AS paid
    FROM {{function_execution}}
    WHERE fiscal_year = 2024
    GROUP BY ALL
), rated AS (
    SELECT *,
        paid::DOUBLE / nullif(committed, 0)::DOUBLE AS execution_rate,
        execution_rate * 100 AS execution_pct,
        paid::DOUBLE / nullif(population_base, 0) AS paid_per_capita
    FROM totals
)
SELECT row_number() OVER (ORDER BY execution_rate NULLS LAST, function_code, function_name)
    AS lowest_rate_rank, *
FROM rated
ORDER BY lowest_rate_rank
