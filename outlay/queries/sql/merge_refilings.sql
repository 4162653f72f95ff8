-- The raw ledger with each refiled entity-year replaced by its last filing.
SELECT *, NULL::BIGINT AS filing_id
FROM raw_ledger ANTI JOIN filing_lines USING (fiscal_year, entity_id)
UNION ALL
SELECT fiscal_year, institution, entity_id, state, population, stage, account, account_id, amount,
    filing_id
FROM {{filed_figures}}
WHERE is_last
