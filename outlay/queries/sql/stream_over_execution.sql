-- Filings that pay more than they commit in a function.
SELECT fiscal_year, entity_id, filed_at, filing_id, function_code,
    sum(committed) AS committed, sum(paid) AS paid, sum(paid) - sum(committed) AS excess,
    is_last AS is_open
FROM {{filed_figures}}
GROUP BY ALL
HAVING excess > 0
