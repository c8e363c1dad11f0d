SELECT company, Sentimiento, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY company) AS share,
       avg(Polaridad) AS mean_polarity
FROM rated_posts
WHERE Sentimiento IS NOT NULL
GROUP BY company, Sentimiento
