WITH waits AS (
    SELECT company, month, (
        SELECT floor(epoch(min(created_at_datetime)))
        FROM current_posts
        WHERE company = p.company AND in_reply_to = p.id AND user_id = c.official_user_id
          AND created_at_datetime >= p.created_at_datetime
    ) - floor(epoch(created_at_datetime)) AS wait
    FROM current_posts AS p JOIN companies AS c USING (company)
    WHERE month IS NOT NULL AND user_id <> official_user_id
)
SELECT company, month, count(*) AS posts, count(wait) AS answered,
       median(wait) AS median_wait_seconds
FROM waits
GROUP BY ALL
