SELECT context_type, context_value, count(*) AS agents_evaluated, count(*) FILTER (mean < 85) AS agents_below_target
FROM ${agent_means_in_context}
GROUP BY ALL
