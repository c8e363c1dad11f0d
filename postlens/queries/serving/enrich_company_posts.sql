SELECT p.*, location_id, location_name, id_tema_conversacion, topic
FROM posts AS p
LEFT JOIN current_locations USING (company, id)
LEFT JOIN current_topics USING (company, id)
