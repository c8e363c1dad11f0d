WITH ids AS (
    SELECT company, id FROM listed_raw_posts UNION SELECT company, id FROM posts
),
damaged AS (
    SELECT p.*, f[13] AS field,
           try_cast(regexp_extract(f[13], '\A\d+(\.\d+(e\+\d+)?|e\+\d+)\z') AS DOUBLE) AS rounded
    FROM listed_raw_posts AS p JOIN raw_fields USING (record_no)
),
candidates AS (
    SELECT record_no, count(*) AS parents, min(ids.id) AS parent
    FROM damaged JOIN ids ON ids.company = damaged.company AND ids.id::DOUBLE = rounded
    WHERE ids.id IS DISTINCT FROM damaged.id
    GROUP BY record_no
)
SELECT damaged.* EXCLUDE (record_no, field, rounded)
           REPLACE (if(parents = 1, parent, in_reply_to) AS in_reply_to),
       CASE WHEN damaged.in_reply_to IS NOT NULL THEN 'intact'
            WHEN coalesce(field, 'N/A') = 'N/A' THEN 'none'
            WHEN rounded IS NULL THEN 'unreadable'
            WHEN parents = 1 THEN 'repaired'
            WHEN parents > 1 THEN 'ambiguous'
            ELSE 'unmatched'
       END AS parent_status
FROM damaged LEFT JOIN candidates USING (record_no)
