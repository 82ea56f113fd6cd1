SELECT * FROM ${merged_evaluations} WHERE evaluation_id IS NOT NULL
