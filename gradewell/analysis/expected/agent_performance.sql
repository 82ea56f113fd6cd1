SELECT
    agent,
    team,
    supervisor,
    count(*) AS n_evaluations,
    round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score,
    round(avg(if(status = 'Pass', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS pass_rate,
    round(avg(if(critical_error = 'Yes', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS critical_error_rate,
    round(avg(customer_satisfaction)::DECIMAL(38, 9), 2)::DOUBLE AS avg_csat,
    round(avg(resolution_time_min)::DECIMAL(38, 9), 2)::DOUBLE AS avg_resolution_time,
    sum(errors)::BIGINT AS total_errors,
    round(avg(errors)::DECIMAL(38, 9), 2)::DOUBLE AS avg_errors,
    count(*) FILTER (critical_error = 'Yes') AS critical_errors,
    count(*) >= 30 AS eligible_for_ranking,
    coalesce(avg_qa_score < 85, false) AS qa_below_target
FROM evaluations
WHERE data_valid
GROUP BY agent, team, supervisor
