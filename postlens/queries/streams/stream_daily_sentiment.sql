SELECT company, (created_at_datetime AT TIME ZONE 'UTC')::DATE AS day, Sentimiento,
       count(*) AS posts, avg(Polaridad) AS mean_polarity
FROM (SELECT DISTINCT company, id, created_at_datetime, text FROM posts)
JOIN text_sentiments USING (text)
WHERE id IS NOT NULL AND created_at_datetime IS NOT NULL
GROUP BY ALL
