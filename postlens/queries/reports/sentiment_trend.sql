WITH scored AS (
    FROM rated_posts WHERE day IS NOT NULL AND Sentimiento IS NOT NULL
),
calendar AS (
    SELECT company, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM scored
    GROUP BY company
)
SELECT c.company, c.day,
       count(*) FILTER (s.day = c.day) AS posts,
       count(s.day) AS posts_7d,
       avg(Polaridad) AS mean_polarity_7d,
       avg((Sentimiento = 'Positivo')::INT - (Sentimiento = 'Negativo')::INT) AS net_sentiment_7d
FROM calendar AS c
LEFT JOIN scored AS s ON s.company = c.company AND s.day BETWEEN c.day - 6 AND c.day
GROUP BY ALL
