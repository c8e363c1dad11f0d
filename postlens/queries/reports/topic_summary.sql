SELECT company, coalesce(topic, 'N/A') AS topic, count(*) AS posts, count(Polaridad) AS scored,
       avg(Polaridad) AS mean_polarity,
       count(*) / sum(count(*)) OVER (PARTITION BY company) AS share
FROM rated_posts LEFT JOIN current_topics USING (company, id)
GROUP BY 1, 2
