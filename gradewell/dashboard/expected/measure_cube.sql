SELECT
    ['period,team,process', 'period,team', 'period,process', 'period', 'team,process', 'team', 'process', 'all']
        [grouping(period, team, process) + 1] AS grouped_by,
    period,
    team,
    process,
    count(*) AS n_evaluations,
    count(DISTINCT agent) AS agents_evaluated,
    avg(evaluation_score) AS avg_qa_score,
    avg(evaluation_score) - 85 AS qa_vs_target,
    avg(if(status = 'Pass', 100, 0)) AS pass_rate,
    100 - pass_rate AS fail_rate,
    count(*) FILTER (critical_error = 'Yes') AS critical_errors,
    avg(if(critical_error = 'Yes', 100, 0)) AS critical_error_rate,
    sum(errors)::BIGINT AS total_errors,
    avg(errors) AS avg_errors,
    avg(customer_satisfaction) AS avg_csat,
    avg(customer_satisfaction) - 4.2 AS csat_vs_target,
    avg(resolution_time_min) AS avg_resolution_time,
    min(resolution_time_min) AS min_resolution_time,
    max(resolution_time_min) AS max_resolution_time
FROM (SELECT *, strftime(eval_date, '%Y-%m') AS period FROM evaluations)
GROUP BY CUBE (period, team, process)
HAVING count(*) > 0
