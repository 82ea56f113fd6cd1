SELECT
    count(*) AS n_evaluations,
    round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score,
    round(avg(if(status = 'Pass', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS pass_rate,
    round(avg(if(critical_error = 'Yes', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS critical_error_rate,
    round(avg(customer_satisfaction)::DECIMAL(38, 9), 2)::DOUBLE AS avg_csat,
    round(avg(resolution_time_min)::DECIMAL(38, 9), 2)::DOUBLE AS avg_resolution_time,
    round(avg(if(status = 'Fail', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS fail_rate,
    round(avg(errors)::DECIMAL(38, 9), 2)::DOUBLE AS avg_errors,
    count(DISTINCT agent) AS n_agents,
    count(DISTINCT team) AS n_teams,
    count(DISTINCT process) AS n_processes,
    min(eval_date) AS period_start,
    max(eval_date) AS period_end
FROM evaluations
WHERE data_valid
