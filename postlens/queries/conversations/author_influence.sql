WITH RECURSIVE shares AS (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share
    FROM author_links
),
authors AS (
    SELECT user_id, count(*) OVER () AS n, user_id NOT IN (SELECT source FROM shares) AS silent
    FROM (SELECT source AS user_id FROM shares UNION SELECT target FROM shares)
),
ranks AS (
    SELECT 0 AS step, user_id, n, silent, 1 / n AS influence FROM authors
    UNION ALL
    SELECT step + 1, user_id, n, silent,
           0.15 / n + 0.85 * (coalesce(passed, 0) + sum(if(silent, influence, 0)) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT target AS user_id, sum(influence * share) AS passed
        FROM ranks JOIN shares ON source = user_id
        GROUP BY target
    ) USING (user_id)
    WHERE step < 20
)
SELECT user_id, influence,
       (SELECT coalesce(sum(weight), 0) FROM author_links WHERE target = user_id)::BIGINT
           AS replies_received
FROM ranks
WHERE step = 20
