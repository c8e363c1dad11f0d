-- \B before the @ says that no handle character comes before it.
WITH mentioned AS (
    SELECT DISTINCT company, id, user_id,
           lower(unnest(regexp_extract_all(text, '\B@(\w+)', 1))) AS handle
    FROM current_posts
)
SELECT company,
       row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, handle)::INT AS rank,
       handle, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM mentioned
GROUP BY company, handle
QUALIFY rank <= 20
