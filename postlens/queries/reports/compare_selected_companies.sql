SELECT *,
       posts / sum(posts) OVER (PARTITION BY month) AS post_share,
       views / nullif(sum(views) OVER (PARTITION BY month), 0) AS view_share,
       rank() OVER (PARTITION BY month ORDER BY posts DESC)::INT AS rank
FROM (
    SELECT company, month, count(*) AS posts, sum(coalesce(view_count, 0))::BIGINT AS views
    FROM current_posts
    WHERE month IS NOT NULL AND company IN ('quibrex', 'tavenor', 'belquora')
    GROUP BY ALL
)
