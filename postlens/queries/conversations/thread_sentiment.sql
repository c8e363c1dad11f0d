SELECT company, root_id, count(*) AS posts, count(DISTINCT user_id) AS authors,
       max(depth) AS max_depth,
       max(Polaridad) FILTER (id = root_id) AS root_polarity,
       avg(Polaridad) FILTER (id <> root_id) AS reply_polarity
FROM rated_posts JOIN threads USING (company, id)
GROUP BY company, root_id
HAVING count(*) >= 2
