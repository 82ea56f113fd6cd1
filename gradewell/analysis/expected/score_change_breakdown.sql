WITH dated AS (
    SELECT *, avg(evaluation_score) OVER (PARTITION BY process) AS process_mean
    FROM ${scored_evaluations}
    WHERE eval_date IS NOT NULL
),
months AS (
    SELECT period, count(*) AS n_evaluations, avg(evaluation_score) AS avg_qa_score, avg(process_mean) AS mix_score
    FROM dated
    GROUP BY period
)
SELECT
    *,
    avg_qa_score - lag(avg_qa_score) OVER (ORDER BY period) AS score_change,
    mix_score - lag(mix_score) OVER (ORDER BY period) AS mix_effect,
    score_change - mix_effect AS performance_effect
FROM months
