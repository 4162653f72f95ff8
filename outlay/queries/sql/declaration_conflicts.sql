-- Declarations with several names, states or populations, and the most frequent of each.
WITH counted AS (
    SELECT *,
        count(institution) OVER (PARTITION BY fiscal_year, entity_id, institution) AS same_name,
        count(state) OVER (PARTITION BY fiscal_year, entity_id, state) AS same_state,
        count(population) OVER (PARTITION BY fiscal_year, entity_id, population) AS same_population
    FROM raw_ledger
    WHERE entity_id IS NOT NULL
)
SELECT fiscal_year, entity_id,
    count(DISTINCT institution) AS institutions,
    count(DISTINCT state) AS states,
    count(DISTINCT population) AS populations,
    first(institution ORDER BY same_name DESC, institution) AS usual_institution,
    first(state ORDER BY same_state DESC, state) AS usual_state,
    first(population ORDER BY same_population DESC, population) AS usual_population
FROM counted
GROUP BY ALL
HAVING greatest(institutions, states, populations) > 1
