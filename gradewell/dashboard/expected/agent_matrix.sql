SELECT
    agent,
    team,
    supervisor,
    count(*) AS n_evaluations,
    avg(evaluation_score) AS avg_qa_score,
    avg(if(status = 'Pass', 100, 0)) AS pass_rate,
    avg(customer_satisfaction) AS avg_csat,
    avg(errors) AS avg_errors,
    count(*) FILTER (critical_error = 'Yes') AS critical_errors,
    avg(resolution_time_min) AS avg_resolution_time,
    CASE WHEN avg_qa_score >= 95 THEN '#2ecc71' WHEN avg_qa_score >= 85 THEN '#f39c12'
         WHEN avg_qa_score < 85 THEN '#e74c3c' END AS score_color,
    if(critical_errors = 0, '#2ecc71', '#e74c3c') AS critical_color
FROM evaluations
GROUP BY agent, team, supervisor
