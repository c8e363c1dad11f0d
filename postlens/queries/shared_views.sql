-- Views that the statements of several queries build on.
WITH RECURSIVE

current_posts AS (
    SELECT *, (created_at_datetime AT TIME ZONE 'UTC')::DATE AS day, strftime(day, '%Y-%m') AS month
    FROM posts
    WHERE id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY company, id)
),
current_locations AS (
    SELECT company, id, location_id, location_name, country
    FROM post_locations LEFT JOIN locations USING (location_id)
    WHERE id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY company, id)
),
current_topics AS (
    SELECT company, id, id_tema_conversacion, topic
    FROM post_topics LEFT JOIN topics USING (id_tema_conversacion)
    WHERE id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY company, id)
),

-- The external classifier.
usable_scores AS (
    SELECT row_no, company, id,
           raw[1][1].score AS pos, raw[1][2].score AS neu, raw[1][3].score AS neg
    FROM model_outputs
    WHERE isfinite(pos) AND isfinite(neu) AND isfinite(neg)
),
all_sentiments AS (
    SELECT *, pos - neg + neu AS Polaridad,
           CASE WHEN pos > greatest(neu, neg) AND Polaridad > 0.75::DOUBLE
                     AND neu <= 0.1::DOUBLE AND pos >= 0.7::DOUBLE THEN 'Positivo'
                WHEN neg > greatest(pos, neu) AND Polaridad < -0.3::DOUBLE THEN 'Negativo'
                ELSE 'Neutral'
           END AS Sentimiento
    FROM usable_scores
),
current_sentiments AS (
    SELECT * EXCLUDE (row_no), row_no AS output_row_no
    FROM all_sentiments
    WHERE id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY company, id)
),
rated_posts AS (
    SELECT *,
           coalesce(reply_count, 0) + coalesce(retweet_count, 0)
               + coalesce(favorite_count, 0) + coalesce(quote_count, 0) AS reactions
    FROM current_posts LEFT JOIN current_sentiments USING (company, id)
),
serving_posts AS (
    SELECT s.company, s.id, p.* EXCLUDE (row_no, company, id, day, country), Sentimiento, Polaridad
    FROM current_sentiments AS s
    LEFT JOIN (
        FROM current_posts
        LEFT JOIN current_locations USING (company, id)
        LEFT JOIN current_topics USING (company, id)
    ) AS p ON p.company = s.company AND p.id = s.id
),
agreed_labels AS (
    SELECT company, id, min(label) AS hand_label
    FROM hand_labels
    WHERE label IN ('Positivo', 'Neutral', 'Negativo')
    GROUP BY company, id
    HAVING count(DISTINCT label) = 1
),

-- Landed pages.
entries AS (
    SELECT *,
           coalesce(e.lang IN ('hi', 'tl', 'in'), false) AS blocked,
           coalesce(contains(lower(e."user".screen_name), 'ondrela')
                    AND lower(e."user".screen_name) <> 'ondrelanews', false) AS namesake,
           replace(regexp_replace(e.text, '[^\p{L}\p{N}\p{Z}\t-\r\x1c-\x1f\x85#@/:%.,_-]', '', 'g'),
                   chr(10), ' ') AS cleaned
    FROM (
        SELECT company, crawl_id, page_no, fetched_at,
               unnest(posts) AS e, generate_subscripts(posts, 1)::INT - 1 AS pos
        FROM search_pages
    )
    WHERE e IS NOT NULL
),
collected AS (
    SELECT company, crawl_id, page_no, fetched_at, pos,
           e."user".id AS user_id, e."user".screen_name AS username, e.id,
           CASE WHEN regexp_full_match(e.created_at_datetime,
                                       '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d')
                THEN try_strptime(e.created_at_datetime, '%Y-%m-%d %H:%M:%S%z')
           END AS created_at_datetime,
           cleaned AS text, nullif(e.lang, '') AS lang,
           e.reply_count, e.retweet_count, e.favorite_count, e.view_count,
           nullif(e."user".location, '') AS location,
           CASE WHEN len(e.hashtags) > 0 THEN e.hashtags END AS hashtags,
           e.in_reply_to, e.quote, e.quote_count
    FROM entries
    WHERE NOT blocked AND NOT namesake
),
page_stalls AS (
    WITH tails AS (
        SELECT crawl_id, page_no, arg_max(id, pos) FILTER (id IS NOT NULL) AS last_id
        FROM (SELECT DISTINCT crawl_id, page_no FROM search_pages)
        LEFT JOIN collected USING (crawl_id, page_no)
        GROUP BY crawl_id, page_no
    ),
    carried AS (
        SELECT *, last_value(last_id IGNORE NULLS) OVER crawl AS tail_id
        FROM tails WINDOW crawl AS (PARTITION BY crawl_id ORDER BY page_no)
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY crawl_id ORDER BY page_no)
                  - row_number() OVER (PARTITION BY crawl_id, tail_id ORDER BY page_no) AS run
        FROM carried
    )
    SELECT *, row_number() OVER (PARTITION BY crawl_id, tail_id, run ORDER BY page_no) - 1 AS n,
           tail_id IS NOT NULL AND n > 0 AND n % 3 = 0 AS stalled
    FROM runs
),

-- Raw CSV records.
raw_fields AS (
    SELECT *, coalesce(f[1] = 'user_id', false) AS is_header
    FROM (
        SELECT *, [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(record || '*', '("(?:[^"]|"")*"|[^*]*)\*', 1)
        ] AS f
        FROM csv_records
    )
),
raw_posts AS (
    SELECT record_no, split_part(path, '/', 2) AS company,
           ids[1] AS user_id, f[2] AS username, ids[3] AS id,
           CASE WHEN regexp_full_match(f[4], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d')
                THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S%z')
           END AS created_at_datetime,
           f[5] AS text, nullif(f[6], 'N/A') AS lang,
           counters[7] AS reply_count, counters[8] AS retweet_count,
           counters[9] AS favorite_count, counters[10] AS view_count,
           nullif(f[11], 'N/A') AS location,
           CASE WHEN regexp_full_match(f[12], '\[''[^'']*''(, ''[^'']*'')*\]')
                THEN regexp_extract_all(f[12], '''([^'']*)''', 1)
           END AS hashtags,
           ids[13] AS in_reply_to, f[14] AS quote, counters[15] AS quote_count
    FROM (
        SELECT *,
               [try_cast(regexp_extract(x, '\A(\d+)\z', 1) AS BIGINT) FOR x IN f] AS ids,
               [try_cast(regexp_extract(x, '\A(\d+)(\.0)?\z', 1) AS BIGINT) FOR x IN f] AS counters
        FROM raw_fields
        WHERE len(f) = 15 AND NOT is_header
    )
),
listed_raw_posts AS (
    FROM raw_posts WHERE company IN (SELECT company FROM companies)
),

-- The word-weight classifier, applied to every non-empty text there is.
text_scores AS (
    SELECT text, p / (p + u + n) AS pos, u / (p + u + n) AS neu, n / (p + u + n) AS neg
    FROM (
        SELECT text,
               1 + coalesce(sum(positive), 0)::DOUBLE AS p,
               1 + coalesce(sum(neutral), 0)::DOUBLE AS u,
               1 + coalesce(sum(negative), 0)::DOUBLE AS n
        FROM (
            SELECT text, unnest([''] || regexp_extract_all(text, '[\p{L}\p{N}]+')) AS word
            FROM (
                SELECT text FROM posts
                UNION SELECT text FROM collected
                UNION SELECT text FROM raw_posts
            )
            WHERE text <> ''
        )
        LEFT JOIN model_terms ON term = lower(word)
        GROUP BY text
    )
),
text_sentiments AS (
    SELECT text, pos - neg + neu AS Polaridad,
           CASE WHEN pos > greatest(neu, neg) AND Polaridad > 0.75::DOUBLE
                     AND neu <= 0.1::DOUBLE AND pos >= 0.7::DOUBLE THEN 'Positivo'
                WHEN neg > greatest(pos, neu) AND Polaridad < -0.3::DOUBLE THEN 'Negativo'
                ELSE 'Neutral'
           END AS Sentimiento
    FROM text_scores
),

-- From landed pages, by way of the raw files, to the serving table.
saved_posts AS (
    SELECT company, id, * EXCLUDE (company, id, crawl_id, page_no, fetched_at, pos) REPLACE (
        nullif(username, '') AS username,
        nullif(text, '') AS text,
        nullif(lang, 'N/A') AS lang,
        nullif(location, 'N/A') AS location,
        nullif([tag FOR tag IN hashtags IF tag IS NOT NULL], []) AS hashtags,
        nullif(quote, '') AS quote
    )
    FROM collected
    WHERE id IS NOT NULL
),
ranked_copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY company, id
        ORDER BY view_count DESC, user_id DESC, username DESC, created_at_datetime DESC, text DESC,
                 lang DESC, reply_count DESC, retweet_count DESC, favorite_count DESC,
                 location DESC, hashtags DESC, in_reply_to DESC, quote DESC, quote_count DESC
    ) AS staleness
    FROM saved_posts
),
served_pages AS (
    SELECT p.* EXCLUDE (staleness), location_id, location_name, id_tema_conversacion, topic,
           Sentimiento, Polaridad
    FROM ranked_copies AS p
    JOIN text_sentiments USING (text)
    LEFT JOIN current_locations USING (company, id)
    LEFT JOIN current_topics USING (company, id)
    QUALIFY staleness = min(staleness) OVER (PARTITION BY company, id)
),

-- Conversations.
threads AS (
    SELECT company, id, id AS root_id, 0 AS depth,
           if(in_reply_to IS NULL, 'complete', 'cut') AS status
    FROM current_posts AS p
    WHERE NOT EXISTS (FROM current_posts WHERE company = p.company AND id = p.in_reply_to)
    UNION ALL
    SELECT p.company, p.id, t.root_id, t.depth + 1, t.status
    FROM threads AS t JOIN current_posts AS p ON p.company = t.company AND p.in_reply_to = t.id
),
author_links AS (
    SELECT r.user_id AS source, p.user_id AS target, count(*) AS weight
    FROM current_posts AS r
    JOIN current_posts AS p ON p.company = r.company AND p.id = r.in_reply_to
    WHERE r.user_id <> p.user_id
    GROUP BY ALL
)
