WITH members AS (
    SELECT company, list_distinct(list(user_id)) AS authors, list_distinct(list(id)) AS ids
    FROM posts
    GROUP BY company
)
SELECT a.company AS company_a, b.company AS company_b,
       len(list_intersect(a.authors, b.authors)) AS shared_authors,
       len(list_intersect(a.ids, b.ids)) AS shared_posts,
       shared_authors / nullif(list_unique(a.authors || b.authors), 0) AS author_overlap
FROM members AS a JOIN members AS b ON a.company < b.company
