SELECT errors, count(*) AS n_evaluations, if(errors = 0, 'green', if(errors <= 2, 'yellow', 'red')) AS band
FROM evaluations
WHERE data_valid AND errors IS NOT NULL
GROUP BY errors
