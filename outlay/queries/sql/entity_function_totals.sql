-- The execution cells added up per year, entity and function code.
SELECT fiscal_year, entity_id, function_code,
    sum(committed) AS committed,
    sum(paid) AS paid,
    max(population) AS population,
    CASE WHEN sum(committed) > 0
        THEN sum(paid)::DOUBLE / sum(committed)::DOUBLE END AS execution_rate
FROM {{function_execution}}
GROUP BY ALL
