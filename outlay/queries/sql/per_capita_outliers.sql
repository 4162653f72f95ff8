-- Spending per inhabitant whose modified z-score, on a log scale, exceeds 3.5.
WITH spending AS (
    SELECT fiscal_year, entity_id, function_code, paid::DOUBLE / population AS paid_per_capita,
        ln(paid_per_capita) AS x
    FROM {{entity_function_totals}}
    WHERE paid > 0 AND population > 0
), centred AS (
    SELECT *, median(x) OVER (PARTITION BY fiscal_year, function_code) AS m FROM spending
), spread AS (
    SELECT *, median(abs(x - m)) OVER (PARTITION BY fiscal_year, function_code) AS d FROM centred
)
SELECT fiscal_year, entity_id, function_code, paid_per_capita, exp(m) AS typical_per_capita,
    0.6745 * (x - m) / nullif(d, 0) AS score
FROM spread
WHERE abs(score) > 3.5
