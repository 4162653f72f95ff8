-- Each filing line once, with its filing's place in order and what it adds to the figures.
SELECT *,
    dense_rank() OVER (declaration ORDER BY filed_at, filing_id) AS version_no,
    dense_rank() OVER (declaration ORDER BY filed_at DESC, filing_id DESC) = 1 AS is_last,
    CASE WHEN regexp_full_match(account, '[0-9]{2} - [^\r\n]+')
        AND institution IS NOT NULL AND state IS NOT NULL AND population IS NOT NULL
        THEN left(account, 2) END AS function_code,
    CASE WHEN function_code IS NOT NULL AND stage = 'Despesas Empenhadas'
        THEN coalesce(amount, 0) ELSE 0 END AS committed,
    CASE WHEN function_code IS NOT NULL AND stage = 'Despesas Pagas'
        THEN coalesce(amount, 0) ELSE 0 END AS paid
FROM (SELECT DISTINCT * FROM filing_lines)
WINDOW declaration AS (PARTITION BY fiscal_year, entity_id)
