-- Counts that describe the consolidated ledger.
WITH ledger AS {{consolidate_ledger}}
SELECT 'files' AS metric, 'all' AS item, count(*) AS total
FROM {{header_audit}}
WHERE verdict = 'valid'
UNION ALL
SELECT 'rows', 'all', count(*) FROM ledger
UNION ALL
SELECT 'entities_per_year', fiscal_year::VARCHAR, count(DISTINCT entity_id) FROM ledger GROUP BY ALL
UNION ALL
SELECT 'rows_per_level', account_level, count(*) FROM ledger GROUP BY ALL
