WITH matches AS (
    SELECT
        *,
        strftime(eval_date, '%Y-%m') AS period,
        CASE WHEN evaluation_score >= 95 THEN 'Excellent' WHEN evaluation_score >= 90 THEN 'Good'
             WHEN evaluation_score >= 85 THEN 'Meets Target' WHEN evaluation_score < 85 THEN 'Below Target'
             ELSE 'Unknown' END AS category
    FROM ${slicer_matches}
),
observed (slicer_id, chart, label, observation, target) AS (
    SELECT slicer_id, 'qa_trend', period, evaluation_score, 85::DOUBLE FROM matches
    UNION ALL SELECT slicer_id, 'csat_trend', period, customer_satisfaction, 4.2 FROM matches
    UNION ALL SELECT slicer_id, 'resolution_trend', period, resolution_time_min, NULL FROM matches
    UNION ALL SELECT slicer_id, 'qa_by_team', team, evaluation_score, 85 FROM matches
    UNION ALL SELECT slicer_id, 'qa_by_process', process, evaluation_score, NULL FROM matches
    UNION ALL SELECT slicer_id, 'errors_by_process', process, if(critical_error = 'Yes', 100, 0), 2 FROM matches
    UNION ALL SELECT slicer_id, 'qa_categories', category, NULL, NULL FROM matches
)
SELECT
    slicer_id,
    chart,
    label,
    count(*) AS n_evaluations,
    if(chart = 'qa_categories', count(*), avg(observation)) AS chart_value,
    target,
    CASE chart
        WHEN 'qa_trend' THEN '#3498db'
        WHEN 'csat_trend' THEN '#f39c12'
        WHEN 'resolution_trend' THEN '#9b59b6'
        WHEN 'qa_by_team' THEN if(chart_value >= 90, '#2ecc71', if(chart_value >= 85, '#f39c12', '#e74c3c'))
        WHEN 'errors_by_process' THEN if(chart_value < 2, '#2ecc71', '#e74c3c')
        WHEN 'qa_categories' THEN CASE label
            WHEN 'Excellent' THEN '#2ecc71' WHEN 'Good' THEN '#3498db'
            WHEN 'Meets Target' THEN '#f39c12' WHEN 'Below Target' THEN '#e74c3c'
        END
    END AS color
FROM observed
WHERE label IS NOT NULL
GROUP BY slicer_id, chart, label, target
