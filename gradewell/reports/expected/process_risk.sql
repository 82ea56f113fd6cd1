SELECT
    process,
    count(*) AS n_evaluations,
    round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score,
    sum(errors)::BIGINT AS total_errors,
    round(avg(errors)::DECIMAL(38, 9), 2)::DOUBLE AS avg_errors,
    count(*) FILTER (critical_error = 'Yes') AS critical_errors,
    round(avg(if(critical_error = 'Yes', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS critical_error_rate,
    round(avg(customer_satisfaction)::DECIMAL(38, 9), 2)::DOUBLE AS avg_csat,
    round(avg(resolution_time_min)::DECIMAL(38, 9), 2)::DOUBLE AS avg_resolution_time,
    CASE WHEN 100 * critical_errors >= 3 * count(*) THEN 'HIGH RISK'
         WHEN 100 * critical_errors >= 2 * count(*) THEN 'MEDIUM RISK' ELSE 'LOW RISK' END AS risk_level,
    critical_error_rate < 2 AS critical_on_target
FROM evaluations
WHERE data_valid
GROUP BY process
