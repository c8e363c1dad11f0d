SELECT id, p.* EXCLUDE (id, company), Sentimiento, Polaridad
FROM (FROM raw_posts WHERE company = 'quibrex' ORDER BY record_no LIMIT 100) AS p
LEFT JOIN text_sentiments AS s ON s.text = p.text AND id IS NOT NULL
