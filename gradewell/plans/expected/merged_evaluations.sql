-- The reporting table after each evaluation's latest change, rows without an id included.
WITH winners AS (
    SELECT * EXCLUDE (changed_at)
    FROM evaluation_updates
    QUALIFY row_number() OVER (PARTITION BY evaluation_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS update_id, 'kept' AS merge_action FROM evaluations ANTI JOIN winners USING (evaluation_id)
UNION ALL BY NAME
SELECT *, if(evaluation_id IN (SELECT evaluation_id FROM evaluations), 'updated', 'inserted') AS merge_action
FROM winners
