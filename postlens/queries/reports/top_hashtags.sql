WITH uses AS (
    SELECT DISTINCT company, id, user_id, Polaridad, lower(unnest(hashtags)) AS hashtag
    FROM rated_posts
)
SELECT company,
       row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, hashtag)::INT AS rank,
       hashtag, count(*) AS posts, count(DISTINCT user_id) AS authors,
       avg(Polaridad) AS mean_polarity
FROM uses
WHERE hashtag <> ''
GROUP BY company, hashtag
QUALIFY rank <= 20
