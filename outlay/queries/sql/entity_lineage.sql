-- Entity codes connected by shared names within a state.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT fiscal_year, entity_id, institution, state
    FROM raw_ledger
    WHERE entity_id IS NOT NULL
), links AS (
    SELECT DISTINCT one.entity_id AS source, other.entity_id AS target
    FROM sightings AS one
    JOIN sightings AS other USING (institution, state)
), reached (entity_id, target) AS (
    SELECT DISTINCT entity_id, entity_id FROM sightings
    UNION
    SELECT entity_id, links.target FROM reached JOIN links ON links.source = reached.target
), members AS (
    SELECT entity_id, min(target) AS lineage_id FROM reached GROUP BY ALL
), lineages AS (
    SELECT lineage_id, count(DISTINCT entity_id) AS lineage_size,
        min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
    FROM members
    JOIN sightings USING (entity_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN lineages USING (lineage_id)
