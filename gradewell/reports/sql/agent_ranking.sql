-- Eligible agents ranked overall and within their team, and compared with the average agent.
-- A rank is one more than the agents with a higher score, so it follows from counts per score. Rounded scores
-- take at most 10,001 values between 0 and 100, which bounds both windows however many agents there are.
WITH team_scores AS (
    SELECT team, avg_qa_score, count(*) AS n_agents
    FROM eligible_agents
    GROUP BY team, avg_qa_score
),
team_ranks AS (
    SELECT
        team,
        avg_qa_score,
        1 + sum(n_agents) OVER (PARTITION BY team ORDER BY avg_qa_score DESC) - n_agents AS team_rank
    FROM team_scores
),
scores AS (
    SELECT avg_qa_score, sum(n_agents) AS n_agents, sum(n_agents * micros(avg_qa_score)) AS score_micros
    FROM team_scores
    GROUP BY avg_qa_score
),
overall_ranks AS (
    SELECT
        avg_qa_score,
        1 + sum(n_agents) OVER (ORDER BY avg_qa_score DESC) - n_agents AS qa_rank,
        sum(n_agents) OVER () AS all_agents,
        sum(score_micros) OVER () AS all_micros
    FROM scores
),
top_20 AS (
    SELECT struct(-avg_qa_score AS score, agent, team, supervisor) AS place
    FROM eligible_agents
    ORDER BY place
    LIMIT 20
)
SELECT
    agent,
    team,
    supervisor,
    n_evaluations,
    avg_qa_score,
    pass_rate,
    avg_csat,
    critical_error_rate,
    qa_rank,
    team_rank,
    rounded_mean(all_micros, all_agents, 2) AS global_avg_qa,
    rounded_mean(micros(avg_qa_score) * all_agents - all_micros, all_agents, 2) AS deviation,
    qa_category,
    struct(-avg_qa_score AS score, agent, team, supervisor) <= (SELECT max(place) FROM top_20) AS in_top_20
FROM eligible_agents
JOIN (team_ranks JOIN overall_ranks USING (avg_qa_score)) USING (team, avg_qa_score)
