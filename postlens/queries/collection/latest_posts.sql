SELECT company,
       row_number() OVER (
           PARTITION BY company ORDER BY created_at_datetime DESC, id DESC
       )::INT AS rank,
       id, created_at_datetime, username, text
FROM current_posts
WHERE created_at_datetime IS NOT NULL
QUALIFY rank <= 100
