WITH valid AS (
    SELECT *, strftime(eval_date, '%Y-%m') AS period FROM evaluations WHERE data_valid
),
observed (chart, label, observation, target) AS (
    SELECT 'qa_trend', period, evaluation_score, 85::DOUBLE FROM valid WHERE period IS NOT NULL
    UNION ALL SELECT 'csat_trend', period, customer_satisfaction, 4.2 FROM valid WHERE period IS NOT NULL
    UNION ALL SELECT 'qa_by_team', team, evaluation_score, 85 FROM valid
    UNION ALL SELECT 'errors_by_process', process, if(critical_error = 'Yes', 100, 0), 2 FROM valid
),
points AS (
    SELECT chart, label, round(100 * sum(observation) / count(observation)) / 100 AS chart_value, target
    FROM observed
    GROUP BY ALL
)
SELECT
    chart,
    label,
    (row_number() OVER (
        PARTITION BY chart
        ORDER BY chart_value * CASE chart WHEN 'qa_by_team' THEN 1 WHEN 'errors_by_process' THEN -1 END, label
    ))::INT AS sort_order,
    chart_value,
    target,
    coalesce(if(chart = 'errors_by_process', chart_value < target, chart_value >= target), false) AS on_target,
    CASE chart WHEN 'qa_trend' THEN 'blue' WHEN 'csat_trend' THEN 'yellow'
         ELSE if(on_target, 'green', 'red') END AS band
FROM points
