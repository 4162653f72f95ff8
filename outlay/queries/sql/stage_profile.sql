-- Rows and years per spending stage.
SELECT stage, count(*) AS row_count, coalesce(sum(amount), 0) AS amount_checksum,
    count(DISTINCT fiscal_year) AS years
FROM raw_ledger
WHERE stage IS NOT NULL
GROUP BY ALL
ORDER BY row_count DESC
