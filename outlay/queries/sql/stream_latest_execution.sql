-- The totals of each entity-year's last filing.
SELECT fiscal_year, entity_id, filing_id, valid_from AS filed_at, line_count, committed, paid,
    CASE WHEN committed > 0 THEN paid::DOUBLE / committed::DOUBLE END AS execution_rate
FROM {{filing_history}}
WHERE is_current
