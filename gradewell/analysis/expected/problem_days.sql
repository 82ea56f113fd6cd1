WITH days AS (
    SELECT process, eval_date, count(*) AS n_evaluations, avg(evaluation_score) AS avg_qa_score
    FROM ${scored_evaluations}
    GROUP BY process, eval_date
)
SELECT
    days.*,
    count(*) AS baseline_days,
    avg(earlier.avg_qa_score) AS baseline_mean,
    stddev_samp(earlier.avg_qa_score) AS baseline_stddev
FROM days
JOIN days AS earlier ON earlier.process = days.process AND days.eval_date - earlier.eval_date BETWEEN 1 AND 28
GROUP BY ALL
HAVING baseline_days >= 7
    AND count(DISTINCT earlier.avg_qa_score) > 1
    AND days.avg_qa_score < baseline_mean - 3 * baseline_stddev
