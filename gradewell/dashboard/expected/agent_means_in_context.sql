-- Each agent's mean score overall and in every team, supervisor, process and month.
SELECT context_type, context_value, agent, avg(evaluation_score) AS mean
FROM (SELECT *, 'all' AS "all", strftime(eval_date, '%Y-%m') AS period FROM evaluations)
UNPIVOT (context_value FOR context_type IN ("all", team, supervisor, process, period))
GROUP BY ALL
