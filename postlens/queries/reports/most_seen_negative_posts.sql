SELECT company, month,
       row_number() OVER (
           PARTITION BY company, month ORDER BY view_count DESC NULLS LAST, id
       )::INT AS rank,
       id, username, text, view_count, Polaridad
FROM rated_posts
WHERE month IS NOT NULL AND Sentimiento = 'Negativo'
QUALIFY rank <= 10
