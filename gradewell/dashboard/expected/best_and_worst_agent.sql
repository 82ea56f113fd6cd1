WITH means AS (
    SELECT *, mean = max(mean) OVER context AS is_top, mean = min(mean) OVER context AS is_bottom
    FROM ${agent_means_in_context}
    WHERE mean IS NOT NULL
    WINDOW context AS (PARTITION BY context_type, context_value)
)
SELECT
    context_type,
    context_value,
    min(agent) FILTER (is_top) AS top_agent,
    max(mean) AS top_score,
    count(*) FILTER (is_top) AS top_ties,
    min(agent) FILTER (is_bottom) AS bottom_agent,
    min(mean) AS bottom_score,
    count(*) FILTER (is_bottom) AS bottom_ties
FROM means
GROUP BY ALL
