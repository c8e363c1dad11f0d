WITH paused AS (
    SELECT company, user_id, id, created_at_datetime AS created,
           epoch_us(created_at_datetime) - lag(epoch_us(created_at_datetime))
               OVER (PARTITION BY company, user_id ORDER BY created_at_datetime) AS pause
    FROM posts
    WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at_datetime IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 30 * 60 * 1000000)
                  OVER (PARTITION BY company, user_id ORDER BY created) AS session
    FROM paused
)
SELECT company, user_id, min(created) AS first_at, max(created) AS last_at,
       count(DISTINCT id) AS posts
FROM numbered
GROUP BY company, user_id, session
HAVING count(DISTINCT id) >= 3
