WITH declared AS (SELECT * FROM raw_ledger WHERE entity_id IS NOT NULL),
institutions AS (
    SELECT fiscal_year, entity_id, institution AS usual_institution
    FROM declared WHERE institution IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY fiscal_year, entity_id ORDER BY count(*) DESC, institution) = 1
),
states AS (
    SELECT fiscal_year, entity_id, state AS usual_state
    FROM declared WHERE state IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY fiscal_year, entity_id ORDER BY count(*) DESC, state) = 1
),
populations AS (
    SELECT fiscal_year, entity_id, population AS usual_population
    FROM declared WHERE population IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY fiscal_year, entity_id ORDER BY count(*) DESC, population) = 1
),
classified AS (SELECT * FROM {{classify_accounts}}),
labels AS (
    SELECT account_code, account AS usual_account
    FROM classified WHERE account_code IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY account_code ORDER BY count(*) DESC, account) = 1
),
compared AS (
    SELECT classified.*,
           coalesce(usual_institution, institution) AS new_institution,
           coalesce(usual_state, state) AS new_state,
           coalesce(usual_population, population) AS new_population,
           CASE translate(trim(stage, ' '), 'ADEGHMNPS', 'adeghmnps')
               WHEN 'despesas empenhadas' THEN 'Despesas Empenhadas'
               WHEN 'despesas pagas' THEN 'Despesas Pagas'
               ELSE stage
           END AS new_stage,
           coalesce(listed.function_code || ' - ' || listed.function_name, usual_account, account)
               AS new_account
    FROM classified
    LEFT JOIN institutions USING (fiscal_year, entity_id)
    LEFT JOIN states USING (fiscal_year, entity_id)
    LEFT JOIN populations USING (fiscal_year, entity_id)
    LEFT JOIN labels USING (account_code)
    LEFT JOIN function_names AS listed ON listed.function_code = account_code
)
SELECT fiscal_year, new_institution AS institution, entity_id, new_state AS state,
       new_population AS population, new_stage AS stage, new_account AS account, account_id, amount,
       concat_ws(
           ',',
           CASE WHEN compared.institution IS DISTINCT FROM new_institution
                  OR compared.state IS DISTINCT FROM new_state
                  OR compared.population IS DISTINCT FROM new_population THEN 'identity' END,
           CASE WHEN compared.stage <> new_stage THEN 'stage' END,
           CASE WHEN compared.account <> new_account THEN 'account' END
       ) AS repairs
FROM compared
