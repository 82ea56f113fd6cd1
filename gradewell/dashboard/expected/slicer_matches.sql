-- Every evaluation under every slicer whose filters it passes.
SELECT slicer_id, e.*
FROM dashboard_slicers AS s, evaluations AS e
WHERE (date_from IS NULL OR eval_date >= date_from)
    AND (date_to IS NULL OR eval_date <= date_to)
    AND (coalesce(len(teams), 0) = 0 OR list_contains(teams, team))
    AND (s.supervisor IS NULL OR s.supervisor = e.supervisor)
    AND (s.process IS NULL OR s.process = e.process)
