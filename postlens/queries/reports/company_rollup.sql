SELECT coalesce(company, 'ALL') AS company,
       count(*) AS posts, count(DISTINCT user_id) AS authors,
       sum(coalesce(view_count, 0))::BIGINT AS views,
       count(*) FILTER (Sentimiento = 'Positivo') AS positivo,
       count(*) FILTER (Sentimiento = 'Neutral') AS neutral,
       count(*) FILTER (Sentimiento = 'Negativo') AS negativo,
       avg(Polaridad) AS mean_polarity
FROM rated_posts
GROUP BY ROLLUP (company)
HAVING count(*) > 0
