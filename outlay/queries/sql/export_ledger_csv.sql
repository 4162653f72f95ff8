-- The stored ledger after a trip through CSV, which turns empty text into null.
SELECT fiscal_year,
    nullif(COLUMNS('institution|entity_id|state'), ''),
    population,
    nullif(COLUMNS('stage|account|function'), ''),
    amount
FROM stored_ledger
