-- Each entity's distance from the overall rate, split into mix and execution.
WITH pairs AS (
    SELECT *,
        (sum(paid) OVER by_function)::DOUBLE / (sum(committed) OVER by_function)::DOUBLE
            AS function_rate,
        (sum(paid) OVER ())::DOUBLE / (sum(committed) OVER ())::DOUBLE AS overall_rate
    FROM {{entity_function_totals}}
    WHERE fiscal_year = 2024 AND committed > 0
    WINDOW by_function AS (PARTITION BY function_code)
), entities AS (
    SELECT entity_id,
        sum(paid)::DOUBLE / sum(committed)::DOUBLE AS execution_rate,
        sum(function_rate * committed::DOUBLE) / sum(committed)::DOUBLE AS expected_rate,
        overall_rate
    FROM pairs
    GROUP BY ALL
)
SELECT *,
    (expected_rate - overall_rate) * 100 AS mix_points,
    (execution_rate - expected_rate) * 100 AS execution_points
FROM entities
