SELECT company, id, root_id, depth, coalesce(status, 'cycle') AS status
FROM current_posts LEFT JOIN threads USING (company, id)
