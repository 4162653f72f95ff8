-- Entities numbered from the highest execution rate of the reference year.
WITH totals AS (
    SELECT entity_name, state, entity_id,
        first(population ORDER BY function_code, population) AS population,
        sum(committed) AS committed,
        sum(paid) AS paid
    FROM {{function_execution}}
    WHERE fiscal_year = 2024
    GROUP BY ALL
), rated AS (
    SELECT *,
        paid::DOUBLE / nullif(committed, 0)::DOUBLE AS execution_rate,
        execution_rate * 100 AS execution_pct,
        paid::DOUBLE / nullif(population, 0) AS paid_per_capita
    FROM totals
)
SELECT row_number() OVER (ORDER BY execution_rate DESC NULLS LAST, entity_id, state, entity_name)
    AS rate_rank, *
FROM rated
ORDER BY rate_rank
