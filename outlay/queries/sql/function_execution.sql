-- Committed and paid money per year, declarer and function.
WITH sums AS (
    SELECT fiscal_year, institution, entity_id, state, population,
        left(account, 2) AS function_code,
        substr(account, 6) AS function_name,
        coalesce(sum(amount) FILTER (stage = 'Despesas Empenhadas'), 0) AS committed,
        coalesce(sum(amount) FILTER (stage = 'Despesas Pagas'), 0) AS paid
    FROM raw_ledger
    WHERE regexp_full_match(account, '[0-9]{2} - [^\r\n]+')
        AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
        AND fiscal_year IS NOT NULL AND institution IS NOT NULL AND entity_id IS NOT NULL
        AND state IS NOT NULL AND population IS NOT NULL
    GROUP BY ALL
)
SELECT fiscal_year, institution,
    regexp_replace(institution, '^Prefeitura Municipal d[eoa] ', '') AS entity_name,
    entity_id, state, population, function_code, function_name, committed, paid,
    CASE WHEN committed > 0 THEN paid::DOUBLE / committed::DOUBLE END AS execution_rate,
    execution_rate * 100 AS execution_pct,
    committed - paid AS unpaid,
    paid::DOUBLE / nullif(population, 0) AS paid_per_capita,
    fiscal_year NOT BETWEEN 2020 AND 2024 AS is_partial_year
FROM sums
