-- Cells that paid more than they committed.
SELECT fiscal_year, institution, entity_id, state, population, function_code, function_name,
    committed, paid, paid - committed AS excess, execution_rate
FROM {{function_execution}}
WHERE paid > committed
