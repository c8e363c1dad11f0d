SELECT company, coalesce(nullif(lang, ''), 'N/A') AS lang,
       count(*) AS posts, count(DISTINCT user_id) AS authors,
       sum(coalesce(view_count, 0))::BIGINT AS views,
       count(*) / sum(count(*)) OVER (PARTITION BY company) AS share
FROM current_posts
GROUP BY 1, 2
