-- Unpaid balances from the largest down, with their running share.
WITH balances AS (
    SELECT entity_id, function_code, committed - paid AS unpaid
    FROM {{entity_function_totals}}
    WHERE fiscal_year = 2024 AND committed > paid
)
SELECT *,
    row_number() OVER by_size AS unpaid_rank,
    sum(unpaid) OVER by_size AS cumulative_unpaid,
    (sum(unpaid) OVER by_size)::DOUBLE / (sum(unpaid) OVER ())::DOUBLE AS cumulative_share
FROM balances
WINDOW by_size AS (ORDER BY unpaid DESC, entity_id, function_code)
