-- Who reported in each year.
SELECT *, count(DISTINCT institution) OVER (PARTITION BY fiscal_year) AS institutions_in_year
FROM (SELECT DISTINCT fiscal_year, institution, entity_id, state FROM raw_ledger)
ORDER BY fiscal_year, state NULLS LAST, institution NULLS LAST
