-- Headline counts of the classified ledger.
UNPIVOT (
    SELECT count(*) AS "rows", 16::BIGINT AS "columns",
        count(DISTINCT fiscal_year) AS years, count(DISTINCT entity_id) AS entities
    FROM raw_ledger
) ON COLUMNS(*) INTO NAME metric VALUE total
