-- Checksums per declaration after the partial year is replaced from the landed files.
WITH reloaded AS (
    SELECT fiscal_year, entity_id, amount
    FROM {{parse_landed_files}}
    WHERE fiscal_year = 2025 AND NOT is_malformed
), ledger AS (
    SELECT fiscal_year, entity_id, amount FROM raw_ledger ANTI JOIN reloaded USING (fiscal_year)
    UNION ALL SELECT * FROM reloaded
)
SELECT fiscal_year, entity_id, count(*) AS row_count, coalesce(sum(amount), 0) AS amount_checksum
FROM ledger
GROUP BY ALL
