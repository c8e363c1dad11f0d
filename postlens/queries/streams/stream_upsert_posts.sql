SELECT company, id, p.* EXCLUDE (company, id, day, month), location_id, id_tema_conversacion
FROM current_posts AS p
LEFT JOIN current_locations USING (company, id)
LEFT JOIN current_topics USING (company, id)
