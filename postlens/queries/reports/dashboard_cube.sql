WITH facts AS (
    SELECT company, coalesce(month, 'N/A') AS month, coalesce(topic, 'N/A') AS topic,
           coalesce(Sentimiento, 'N/A') AS Sentimiento, user_id, Polaridad
    FROM rated_posts LEFT JOIN current_topics USING (company, id)
)
SELECT coalesce(company, 'ALL') AS company, coalesce(month, 'ALL') AS month,
       coalesce(topic, 'ALL') AS topic, coalesce(Sentimiento, 'ALL') AS Sentimiento,
       count(*) AS posts, count(DISTINCT user_id) AS authors, avg(Polaridad) AS mean_polarity
FROM facts
GROUP BY CUBE (company, month, topic, Sentimiento)
HAVING count(*) > 0
