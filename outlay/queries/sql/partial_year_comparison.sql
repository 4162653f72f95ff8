-- The partial year against the reference year, over the entities that report in both.
WITH totals AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id, function_code) = 2 AS in_panel
    FROM {{entity_function_totals}}
    WHERE fiscal_year IN (2024, 2025)
), sums AS (
    SELECT function_code,
        count(*) FILTER (fiscal_year = 2024) AS entities_2024,
        count(*) FILTER (fiscal_year = 2025) AS entities_2025,
        count(DISTINCT entity_id) FILTER (in_panel) AS panel_entities,
        coalesce(sum(paid) FILTER (in_panel AND fiscal_year = 2024), 0) AS paid_2024,
        coalesce(sum(paid) FILTER (in_panel AND fiscal_year = 2025), 0) AS paid_2025,
        sum(committed) FILTER (in_panel AND fiscal_year = 2024) AS committed_2024,
        sum(committed) FILTER (in_panel AND fiscal_year = 2025) AS committed_2025
    FROM totals
    GROUP BY ALL
)
SELECT * EXCLUDE (committed_2024, committed_2025),
    CASE WHEN committed_2024 > 0 THEN paid_2024::DOUBLE / committed_2024::DOUBLE END AS rate_2024,
    CASE WHEN committed_2025 > 0 THEN paid_2025::DOUBLE / committed_2025::DOUBLE END AS rate_2025
FROM sums
