WITH labelled AS (
    SELECT
        *,
        strftime(eval_date, '%Y-%m') AS period,
        CASE WHEN evaluation_score >= 95 THEN 'Excellent' WHEN evaluation_score >= 90 THEN 'Good'
             WHEN evaluation_score >= 85 THEN 'Meets Target' WHEN evaluation_score < 85 THEN 'Below Target'
             ELSE 'Unknown' END AS qa_category
    FROM evaluations
)
SELECT
    CASE 0 WHEN grouping(period) THEN 'period' WHEN grouping(team) THEN 'team' WHEN grouping(process) THEN 'process'
           ELSE 'qa_category' END AS grouped_by,
    period,
    team,
    process,
    qa_category,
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
FROM labelled
GROUP BY GROUPING SETS (period, team, process, qa_category)
