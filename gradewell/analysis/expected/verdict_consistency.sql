WITH judged AS (
    SELECT *, avg(if(status = 'Pass', 1, 0)) OVER (PARTITION BY floor(evaluation_score), critical_error) AS chance
    FROM ${scored_evaluations}
)
SELECT
    supervisor,
    count(*) AS n_evaluations,
    count(*) FILTER (status = 'Pass') AS n_passed,
    sum(chance) AS expected_passed,
    (n_passed - expected_passed) / nullif(sqrt(sum(chance * (1 - chance))), 0) AS z_score,
    if(z_score > 3, 'lenient', if(z_score < -3, 'strict', 'consistent')) AS leaning
FROM judged
WHERE supervisor <> 'Unknown'
GROUP BY supervisor
