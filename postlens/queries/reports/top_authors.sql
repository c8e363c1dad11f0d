SELECT company,
       row_number() OVER (PARTITION BY company ORDER BY sum(reactions) DESC, user_id)::INT AS rank,
       user_id, count(*) AS posts, sum(reactions)::BIGINT AS engagement,
       avg(Polaridad) AS mean_polarity
FROM rated_posts LEFT JOIN companies USING (company)
WHERE user_id IS NOT NULL AND user_id IS DISTINCT FROM official_user_id
GROUP BY company, user_id
QUALIFY rank <= 20
