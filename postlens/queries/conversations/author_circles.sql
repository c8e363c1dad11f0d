WITH RECURSIVE mutual AS (
    SELECT source, target FROM author_links INTERSECT SELECT target, source FROM author_links
),
circles (user_id, circle_id) USING KEY (user_id) AS (
    SELECT DISTINCT source, source FROM mutual
    UNION ALL
    SELECT target, min(changed.circle_id)
    FROM circles AS changed
    JOIN mutual ON source = changed.user_id
    JOIN recurring.circles AS partner ON partner.user_id = target
    WHERE changed.circle_id < partner.circle_id
    GROUP BY target
)
SELECT user_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size,
       (SELECT count(*) FROM mutual WHERE source = user_id) AS partners
FROM circles
