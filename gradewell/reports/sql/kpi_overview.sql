-- Volume, indicators, coverage and reporting period in one row.
-- The distinct counts are subqueries so that their shuffle carries names only, not every sum per agent.
SELECT
    coalesce(sum(n_evaluations), 0) AS n_evaluations,
    rounded_mean(sum(score_micros), sum(score_count), 2) AS avg_qa_score,
    rounded_percent(sum(n_passed), sum(n_evaluations), 2) AS pass_rate,
    rounded_percent(sum(critical_errors), sum(n_evaluations), 2) AS critical_error_rate,
    rounded_mean(sum(csat_micros), sum(csat_count), 2) AS avg_csat,
    rounded_mean(sum(time_micros), sum(time_count), 2) AS avg_resolution_time,
    rounded_percent(sum(n_failed), sum(n_evaluations), 2) AS fail_rate,
    rounded_mean(sum(errors_micros), sum(errors_count), 2) AS avg_errors,
    (SELECT count(DISTINCT agent) FROM agent_totals) AS n_agents,
    (SELECT count(DISTINCT team) FROM agent_totals) AS n_teams,
    (SELECT count(DISTINCT process) FROM process_totals) AS n_processes,
    min(eval_date) AS period_start,
    max(eval_date) AS period_end
FROM process_totals
