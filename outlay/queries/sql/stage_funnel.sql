-- Function amounts per stage, as shares of the committed amount.
WITH sums AS (
    SELECT fiscal_year, function_code, stage, coalesce(sum(amount), 0) AS amount
    FROM {{classify_accounts}}
    WHERE account_level = 'function' AND stage IS NOT NULL
    GROUP BY ALL
)
SELECT sums.*, sums.amount::DOUBLE / base.amount::DOUBLE AS share_of_committed
FROM sums
LEFT JOIN (FROM sums WHERE stage = 'Despesas Empenhadas' AND amount > 0) AS base
    USING (fiscal_year, function_code)
