SELECT (row_number() OVER (ORDER BY abs(qa_change) DESC, agent, team, period))::INT AS list_rank, *
FROM ${agent_monthly_change}
QUALIFY list_rank <= 20
