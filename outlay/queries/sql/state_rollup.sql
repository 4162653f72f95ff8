-- Totals by state and function, in which every entity's inhabitants count once.
WITH cells AS {{function_execution}}, members AS (
    SELECT * FROM cells
    UNION ALL SELECT * REPLACE (NULL AS state) FROM cells
    UNION ALL SELECT * REPLACE (NULL AS function_code) FROM cells
    UNION ALL SELECT * REPLACE (NULL AS state, NULL AS function_code) FROM cells
), entities AS (
    SELECT fiscal_year, state, function_code, entity_id,
        max(population) AS population, sum(committed) AS committed, sum(paid) AS paid
    FROM members
    GROUP BY ALL
), totals AS (
    SELECT fiscal_year, state, function_code, count(*) AS entities,
        sum(population)::BIGINT AS population_base, sum(committed) AS committed, sum(paid) AS paid
    FROM entities
    GROUP BY ALL
)
SELECT *,
    CASE WHEN committed > 0 THEN paid::DOUBLE / committed::DOUBLE END AS execution_rate,
    CASE WHEN population_base > 0 THEN paid::DOUBLE / population_base END AS paid_per_capita
FROM totals
