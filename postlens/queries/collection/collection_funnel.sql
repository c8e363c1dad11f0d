WITH fates AS (
    SELECT company, e.id,
           CASE WHEN blocked THEN 'language'
                WHEN namesake THEN 'namesake'
                WHEN e.id IS NULL THEN 'id'
                WHEN coalesce(cleaned, '') = '' THEN 'text'
                ELSE 'ready'
           END AS fate
    FROM entries
)
SELECT company,
       count(fate) AS entries,
       count(*) FILTER (fate = 'language') AS dropped_language,
       count(*) FILTER (fate = 'namesake') AS dropped_namesake,
       count(*) FILTER (fate = 'id') AS no_id,
       count(*) FILTER (fate = 'text') AS no_text,
       count(*) FILTER (fate = 'ready') AS ready,
       count(DISTINCT id) FILTER (fate = 'ready') AS ready_posts
FROM (SELECT DISTINCT company FROM search_pages) LEFT JOIN fates USING (company)
GROUP BY company
