WITH newest AS (
    SELECT user_id AS id, username AS handle, created_at_datetime AS posted_at
    FROM posts
    WHERE user_id IS NOT NULL AND username IS NOT NULL AND created_at_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY posted_at DESC, row_no DESC) = 1
),
decided AS (
    SELECT id, username, seen_at, handle, posted_at,
           CASE WHEN known_users.id IS NULL THEN 'inserted'
                WHEN posted_at > coalesce(seen_at, '-infinity') THEN 'updated'
                ELSE 'kept'
           END AS action
    FROM known_users FULL JOIN newest USING (id)
)
SELECT id, if(action = 'kept', username, handle) AS username,
       if(action = 'kept', seen_at, posted_at) AS seen_at, action
FROM decided
