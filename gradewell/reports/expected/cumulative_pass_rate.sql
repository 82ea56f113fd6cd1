WITH months AS (
    SELECT
        strftime(eval_date, '%Y-%m') AS period,
        count(*) AS n_evaluations,
        count(*) FILTER (status = 'Pass') AS n_passed
    FROM evaluations
    WHERE data_valid
    GROUP BY 1
)
SELECT
    months.*,
    sum(so_far.n_evaluations)::BIGINT AS cumulative_evaluations,
    sum(so_far.n_passed)::BIGINT AS cumulative_passed,
    round((100 * cumulative_passed / cumulative_evaluations)::DECIMAL(38, 9), 2)::DOUBLE AS cumulative_pass_rate
FROM months
JOIN months AS so_far ON so_far.period <= months.period
GROUP BY 1, 2, 3
