SELECT
    slicer_id,
    count(data_valid) AS n_evaluations,
    avg(evaluation_score) AS avg_qa_score,
    avg(if(status = 'Pass', 100, 0)) AS pass_rate,
    avg(if(critical_error = 'Yes', 100, 0)) AS critical_error_rate,
    avg(customer_satisfaction) AS avg_csat,
    if(avg_qa_score >= 90, '#2ecc71', if(avg_qa_score >= 85, '#f39c12', '#e74c3c')) AS qa_color,
    if(pass_rate >= 85, '#2ecc71', '#e74c3c') AS pass_color,
    if(critical_error_rate < 2, '#2ecc71', '#e74c3c') AS critical_color,
    if(avg_csat >= 4.2, '#2ecc71', if(avg_csat >= 3.8, '#f39c12', '#e74c3c')) AS csat_color
FROM dashboard_slicers
LEFT JOIN ${slicer_matches} USING (slicer_id)
GROUP BY slicer_id
