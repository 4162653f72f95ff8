-- Each landed declaration file with its lines and its verdict.
WITH decoded AS (
    SELECT path,
        try_cast(regexp_extract(path, '(?:^|/)([0-9]{4})/[^/]*$', 1) AS BIGINT) AS fiscal_year,
        try(decode(content)) AS text
    FROM landed_files
    WHERE string_split(path, '/')[-1] = 'finbra.csv'
), split AS (
    SELECT path, fiscal_year,
        string_split_regex(regexp_replace(text, '\r?\n$', ''), '\r?\n') AS lines
    FROM decoded
)
SELECT *,
    CASE WHEN fiscal_year IS NULL THEN 'bad_year'
        WHEN lines IS NULL THEN 'bad_encoding'
        WHEN len(lines) < 4 THEN 'too_short'
        WHEN lines[4]
            <> 'Instituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor'
            THEN 'bad_header'
        ELSE 'valid' END AS verdict
FROM split
