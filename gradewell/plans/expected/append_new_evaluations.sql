SELECT *, NULL::BIGINT AS update_id FROM evaluations WHERE evaluation_id IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at)
FROM evaluation_updates
ANTI JOIN evaluations USING (evaluation_id)
QUALIFY row_number() OVER (PARTITION BY evaluation_id ORDER BY update_id) = 1
