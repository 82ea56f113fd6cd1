-- The valid evaluations that have a score, with their month.
SELECT *, strftime(eval_date, '%Y-%m') AS period FROM evaluations WHERE data_valid AND evaluation_score IS NOT NULL
