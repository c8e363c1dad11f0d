SELECT company, id, Sentimiento, Polaridad FROM current_sentiments WHERE company <> 'tavenor'
UNION ALL
SELECT company, id, Sentimiento, Polaridad
FROM current_posts JOIN text_sentiments USING (text)
WHERE company = 'tavenor'
