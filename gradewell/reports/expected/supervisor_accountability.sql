SELECT
    supervisor,
    count(DISTINCT agent) AS n_agents,
    count(*) AS n_evaluations,
    round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score,
    round(avg(if(status = 'Pass', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS pass_rate,
    round(avg(if(critical_error = 'Yes', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS critical_error_rate,
    round(avg(customer_satisfaction)::DECIMAL(38, 9), 2)::DOUBLE AS avg_csat,
    count(*) FILTER (evaluation_score < 85) AS n_below_target,
    round(avg(if(evaluation_score < 85, 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS pct_below_target
FROM evaluations
WHERE data_valid AND supervisor <> 'Unknown'
GROUP BY supervisor
