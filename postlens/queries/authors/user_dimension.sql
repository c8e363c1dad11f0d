SELECT user_id,
       first(username ORDER BY created_at_datetime DESC NULLS LAST, row_no DESC)
           FILTER (username IS NOT NULL) AS username,
       count(DISTINCT id) AS posts,
       count(DISTINCT company) AS companies,
       min(created_at_datetime) AS first_post_at,
       max(created_at_datetime) AS last_post_at
FROM posts
WHERE user_id IS NOT NULL
GROUP BY user_id
