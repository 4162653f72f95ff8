-- Accounts on several rows of one declaration and stage.
WITH every_row AS (
    SELECT fiscal_year, entity_id, stage, account,
        count(*) AS row_count, coalesce(sum(amount), 0) AS amount_sum
    FROM raw_ledger
    GROUP BY ALL
), without_copies AS (
    SELECT fiscal_year, entity_id, stage, account,
        count(*) AS distinct_rows, coalesce(sum(amount), 0) AS distinct_sum
    FROM (SELECT DISTINCT * FROM raw_ledger)
    GROUP BY ALL
)
SELECT fiscal_year, entity_id, stage, account, row_count, distinct_rows, amount_sum,
    amount_sum - distinct_sum AS copied_amount
FROM every_row
JOIN without_copies USING (fiscal_year, entity_id, stage, account)
WHERE row_count > 1
