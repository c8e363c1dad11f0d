SELECT * EXCLUDE (record_no)
FROM listed_raw_posts
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company, id
    ORDER BY view_count DESC, user_id DESC, username DESC, created_at_datetime DESC, text DESC,
             lang DESC, reply_count DESC, retweet_count DESC, favorite_count DESC, location DESC,
             hashtags DESC, in_reply_to DESC, quote DESC, quote_count DESC
) = 1
