WITH encoded AS (
    SELECT row_no, company, [
        user_id::VARCHAR, username, id::VARCHAR,
        strftime(created_at_datetime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S+00:00'),
        text, coalesce(nullif(lang, ''), 'N/A'),
        reply_count::VARCHAR, retweet_count::VARCHAR, favorite_count::VARCHAR, view_count::VARCHAR,
        coalesce(nullif(location, ''), 'N/A'),
        coalesce('[''' || list_aggregate(hashtags, 'string_agg', ''', ''') || ''']', 'N/A'),
        coalesce(in_reply_to::VARCHAR, 'N/A'), quote, quote_count::VARCHAR
    ] AS fields
    FROM posts
)
SELECT row_no, company, array_to_string([
    if(regexp_matches(x, '[*"\r\n]'), '"' || replace(x, '"', '""') || '"', coalesce(x, ''))
    FOR x IN fields
], '*') AS record
FROM encoded
