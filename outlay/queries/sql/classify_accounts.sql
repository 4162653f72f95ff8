-- Every raw line with the seven hierarchy columns that its label implies.
WITH levelled AS (
    SELECT *,
        CASE
            WHEN account IN ('Despesas Exceto Intraorçamentárias', 'Despesas Intraorçamentárias')
                THEN 'total'
            WHEN regexp_full_match(account, '[0-9]{2} - [^\r\n]+') THEN 'function'
            WHEN regexp_full_match(account, '[0-9]{2}\.[0-9]{3} - [^\r\n]+') THEN 'subfunction'
            WHEN regexp_full_match(account, 'FU[0-9]{2} - [^\r\n]+') THEN 'residual'
            ELSE 'unclassified'
        END AS account_level
    FROM raw_ledger
), coded AS (
    SELECT *,
        CASE WHEN account_level NOT IN ('total', 'unclassified')
            THEN split_part(account, ' - ', 1) END AS account_code,
        coalesce(substr(account, length(account_code) + 4), account) AS account_name,
        regexp_extract(account_code, '[0-9]{2}') AS function_code
    FROM levelled
)
SELECT fiscal_year, institution, entity_id, state, population, stage, account,
    account_level, account_code, account_name, function_code,
    CASE WHEN account_level = 'function' THEN account_name
        ELSE function_names.function_name END AS function_name,
    CASE WHEN account_level = 'subfunction' THEN right(account_code, 3) END AS subfunction_code,
    CASE WHEN account_level = 'subfunction' THEN account_name END AS subfunction_name,
    account_id, amount
FROM coded
LEFT JOIN function_names USING (function_code)
