-- Each entity's rank in every complete year, and in the year before.
WITH ranks AS (
    SELECT * EXCLUDE (population),
        CASE WHEN execution_rate IS NOT NULL
            THEN rank() OVER (PARTITION BY fiscal_year ORDER BY execution_rate DESC NULLS LAST)
        END AS rate_rank
    FROM {{entity_year_totals}}
    WHERE fiscal_year BETWEEN 2020 AND 2024
)
SELECT this.*,
    earlier.rate_rank AS previous_rank,
    earlier.rate_rank - this.rate_rank AS places_gained
FROM ranks AS this
LEFT JOIN ranks AS earlier
    ON earlier.entity_id = this.entity_id AND earlier.fiscal_year = this.fiscal_year - 1
