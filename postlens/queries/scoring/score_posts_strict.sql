SELECT id, p.* EXCLUDE (id, record_no), Sentimiento, Polaridad
FROM listed_raw_posts AS p JOIN text_sentiments USING (text)
WHERE id IS NOT NULL
