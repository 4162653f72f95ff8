-- Each cell of the table `compared` beside the medians of all other entities' cells.
SELECT *,
    execution_pct - peer_median_pct AS rate_gap_points,
    paid_per_capita - peer_median_per_capita AS per_capita_gap
FROM (
    SELECT own.*,
        median(peer.execution_pct) AS peer_median_pct,
        median(peer.paid_per_capita) AS peer_median_per_capita
    FROM compared AS own
    LEFT JOIN {{function_execution}} AS peer
        ON peer.fiscal_year = own.fiscal_year
        AND peer.function_name = own.function_name
        AND peer.entity_id <> own.entity_id
    GROUP BY ALL
)
