WITH changes AS (
    SELECT user_id, username, created_at_datetime AS valid_from, row_no
    FROM posts
    WHERE user_id IS NOT NULL AND username IS NOT NULL AND created_at_datetime IS NOT NULL
    QUALIFY username IS DISTINCT FROM
        lag(username) OVER (PARTITION BY user_id ORDER BY created_at_datetime, row_no)
)
SELECT user_id, (row_number() OVER author)::INT AS version, username, valid_from,
       lead(valid_from) OVER author AS valid_to
FROM changes
WINDOW author AS (PARTITION BY user_id ORDER BY valid_from, row_no)
