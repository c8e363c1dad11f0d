SELECT company, id, user_id, created_at_datetime, text,
       (SELECT id FROM current_posts WHERE company = p.company AND id = p.in_reply_to)
           AS in_reply_to,
       CASE WHEN location_name IS NOT NULL THEN location_id END AS location_id,
       CASE WHEN topic IS NOT NULL THEN id_tema_conversacion END AS id_tema_conversacion,
       output_row_no AS id_sentimiento
FROM rated_posts AS p
LEFT JOIN current_locations USING (company, id)
LEFT JOIN current_topics USING (company, id)
