-- Empty values, a literal N/A, null tags and fractions of a second are all that is lost.
SELECT * EXCLUDE (row_no) REPLACE (
    nullif(username, '') AS username,
    date_trunc('second', created_at_datetime) AS created_at_datetime,
    nullif(text, '') AS text,
    nullif(nullif(lang, ''), 'N/A') AS lang,
    nullif(nullif(location, ''), 'N/A') AS location,
    nullif([tag FOR tag IN hashtags IF tag IS NOT NULL], []) AS hashtags,
    nullif(quote, '') AS quote
)
FROM posts
