-- Each known supervisor's span, indicators and share of evaluations under the score target.
SELECT
    supervisor,
    count(DISTINCT agent) AS n_agents,
    sum(n_evaluations) AS n_evaluations,
    rounded_mean(sum(score_micros), sum(score_count), 2) AS avg_qa_score,
    rounded_percent(sum(n_passed), sum(n_evaluations), 2) AS pass_rate,
    rounded_percent(sum(critical_errors), sum(n_evaluations), 2) AS critical_error_rate,
    rounded_mean(sum(csat_micros), sum(csat_count), 2) AS avg_csat,
    sum(n_below_target) AS n_below_target,
    rounded_percent(sum(n_below_target), sum(n_evaluations), 2) AS pct_below_target
FROM agent_totals
WHERE supervisor <> 'Unknown'
GROUP BY supervisor
