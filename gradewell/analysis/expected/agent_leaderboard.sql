-- All agents with enough scored evaluations, numbered from the best.
WITH eligible AS (
    SELECT
        agent,
        team,
        supervisor,
        count(*) AS n_evaluations,
        round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score,
        round(avg(if(status = 'Pass', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS pass_rate,
        round(avg(if(critical_error = 'Yes', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS critical_error_rate,
        round(avg(customer_satisfaction)::DECIMAL(38, 9), 2)::DOUBLE AS avg_csat,
        round(avg(resolution_time_min)::DECIMAL(38, 9), 2)::DOUBLE AS avg_resolution_time
    FROM ${scored_evaluations}
    GROUP BY agent, team, supervisor
    HAVING count(*) >= 30
)
SELECT row_number() OVER (ORDER BY avg_qa_score DESC, agent, team, supervisor) AS global_rank, * FROM eligible
