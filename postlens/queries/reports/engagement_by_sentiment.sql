SELECT company, Sentimiento, count(*) AS posts, avg(reactions) AS mean_engagement,
       quantile_disc(view_count, 0.5) AS median_views, quantile_disc(view_count, 0.9) AS p90_views
FROM rated_posts
WHERE Sentimiento IS NOT NULL
GROUP BY ALL
