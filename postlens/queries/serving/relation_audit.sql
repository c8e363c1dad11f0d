WITH checks AS (
    SELECT company,
           unnest(['author', 'parent', 'location', 'topic', 'sentiment']) AS relation,
           unnest([
               user_id IS NULL,
               in_reply_to IS NULL,
               location_id IS NULL,
               id_tema_conversacion IS NULL,
               NOT EXISTS (FROM model_outputs WHERE company = p.company AND id = p.id)
           ]) AS absent,
           unnest([
               EXISTS (FROM known_users WHERE id = p.user_id),
               EXISTS (FROM posts WHERE company = p.company AND id = p.in_reply_to),
               location_name IS NOT NULL,
               topic IS NOT NULL,
               Sentimiento IS NOT NULL
           ]) AS resolves
    FROM rated_posts AS p
    LEFT JOIN current_locations USING (company, id)
    LEFT JOIN current_topics USING (company, id)
)
SELECT company, relation,
       count(*) FILTER (resolves) AS linked,
       count(*) FILTER (absent) AS missing,
       count(*) FILTER (NOT absent AND NOT resolves) AS broken
FROM checks
GROUP BY ALL
