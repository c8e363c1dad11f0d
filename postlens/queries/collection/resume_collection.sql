WITH saved AS (
    SELECT company, id, in_reply_to, created_at_datetime AT TIME ZONE 'UTC' AS created, true AS old
    FROM raw_posts
    UNION ALL
    SELECT company, id, in_reply_to, created_at_datetime AT TIME ZONE 'UTC', false
    FROM collected
)
SELECT company,
       count(*) FILTER (old) AS rows_before,
       count(*) FILTER (NOT old) AS rows_added,
       count(old) AS rows_after,
       count(DISTINCT id) AS distinct_ids,
       count(DISTINCT in_reply_to) AS distinct_parents,
       coalesce(strftime(min(created) FILTER (old), '%Y-%m-%d'), '2024-12-31') AS cursor_before,
       coalesce(strftime(min(created), '%Y-%m-%d'), '2024-12-31') AS cursor_after,
       keyword || ' until:' || cursor_after AS next_search
FROM companies LEFT JOIN saved USING (company)
GROUP BY company, keyword
