-- Runs of three or more years below the median rate of a function.
WITH low AS (
    SELECT * FROM {{entity_function_totals}}
    WHERE fiscal_year BETWEEN 2020 AND 2024
    QUALIFY execution_rate < median(execution_rate) OVER (PARTITION BY fiscal_year, function_code)
), runs AS (
    SELECT *,
        fiscal_year - row_number() OVER (PARTITION BY entity_id, function_code ORDER BY fiscal_year)
            AS run
    FROM low
)
SELECT entity_id, function_code, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
    count(*) AS low_years, sum(committed - paid) AS unpaid
FROM runs
GROUP BY entity_id, function_code, run
HAVING count(*) >= 3
