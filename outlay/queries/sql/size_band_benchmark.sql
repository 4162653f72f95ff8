-- Each entity against the entities in its population band.
WITH entities AS (
    SELECT entity_id, population,
        CASE WHEN population <= 5000 THEN 1 WHEN population <= 20000 THEN 2
            WHEN population <= 100000 THEN 3 WHEN population <= 500000 THEN 4
            ELSE 5 END::BIGINT AS size_band,
        execution_rate,
        CASE WHEN population > 0 THEN paid::DOUBLE / population END AS paid_per_capita
    FROM {{entity_year_totals}}
    WHERE fiscal_year = 2024
)
SELECT *,
    count(*) OVER band AS band_entities,
    median(execution_rate) OVER band AS band_median_rate,
    median(paid_per_capita) OVER band AS band_median_per_capita,
    CASE WHEN execution_rate IS NOT NULL
        THEN rank() OVER (band ORDER BY execution_rate DESC NULLS LAST) END AS band_rank
FROM entities
WINDOW band AS (PARTITION BY size_band)
