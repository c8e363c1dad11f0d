SELECT company, id, Sentimiento, Polaridad
FROM current_posts ANTI JOIN usable_scores USING (company, id) JOIN text_sentiments USING (text)
