-- The reference year's ranking from the filings made before each quarter's first day.
WITH days AS (
    SELECT day::DATE AS as_of
    FROM generate_series(DATE '2025-04-01', DATE '2026-07-01', INTERVAL 3 MONTH) AS series (day)
), filings AS (
    SELECT entity_id, filing_id, filed_at, sum(committed) AS committed, sum(paid) AS paid,
        count(function_code) FILTER (stage IN ('Despesas Empenhadas', 'Despesas Pagas')) > 0
            AS has_cells
    FROM {{filed_figures}}
    WHERE fiscal_year = 2024
    GROUP BY ALL
), versions AS (
    SELECT * FROM filings
    UNION ALL BY NAME
    SELECT entity_id, committed, paid, true AS has_cells
    FROM {{entity_year_totals}}
    WHERE fiscal_year = 2024
), in_force AS (
    SELECT *, CASE WHEN committed > 0 THEN paid::DOUBLE / committed::DOUBLE END AS execution_rate
    FROM days
    JOIN versions ON filed_at IS NULL OR epoch_us(filed_at) < epoch_us(as_of::TIMESTAMP)
    QUALIFY row_number()
        OVER (PARTITION BY as_of, entity_id ORDER BY filed_at DESC NULLS LAST, filing_id DESC) = 1
)
SELECT as_of, entity_id, filing_id, committed, paid, execution_rate,
    CASE WHEN execution_rate IS NOT NULL
        THEN rank() OVER (PARTITION BY as_of ORDER BY execution_rate DESC NULLS LAST)
    END AS rate_rank
FROM in_force
WHERE has_cells
