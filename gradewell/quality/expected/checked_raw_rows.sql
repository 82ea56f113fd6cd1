-- Every raw row with its parsed day, its null cells, and 1 or 0 for each value that the profile counts as invalid.
SELECT
    *,
    CASE WHEN regexp_full_match(eval_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND eval_date >= '0001'
         THEN try_cast(eval_date AS DATE) END AS day,
    row(evaluation_id, eval_date, agent, team, supervisor, process, evaluation_score, errors, critical_error,
        customer_satisfaction, resolution_time_min, status) AS version,
    list_sum([evaluation_id IS NULL, eval_date IS NULL, agent IS NULL, team IS NULL, supervisor IS NULL,
              process IS NULL, evaluation_score IS NULL, errors IS NULL, critical_error IS NULL,
              customer_satisfaction IS NULL, resolution_time_min IS NULL, status IS NULL]::INT[]) AS null_cells,
    if(evaluation_score BETWEEN 0 AND 100, 0, 1) AS bad_score,
    if(customer_satisfaction BETWEEN 1 AND 5, 0, 1) AS bad_csat,
    if(resolution_time_min <= 0, 1, 0) AS bad_time,
    if(errors < 0, 1, 0) AS bad_errors,
    if(critical_error IN ('Yes', 'No'), 0, 1) AS bad_critical,
    if(status IN ('Pass', 'Fail'), 0, 1) AS bad_status,
    if(day IS NULL, 1, 0) AS bad_date,
    null_cells + bad_score + bad_csat + bad_time + bad_errors + bad_critical + bad_status + bad_date AS faults
FROM evaluations_raw
