-- Rows and labels per account level.
SELECT account_level, count(*) AS row_count, count(DISTINCT account) AS distinct_accounts,
    coalesce(sum(amount), 0) AS amount_checksum
FROM {{classify_accounts}}
GROUP BY ALL
ORDER BY row_count DESC
