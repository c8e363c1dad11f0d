WITH sightings AS (
    SELECT DISTINCT crawl_id, page_no, pos, fetched_at, company, e.id FROM entries
),
discoveries AS (
    SELECT crawl_id
    FROM sightings ANTI JOIN posts USING (company, id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company, id ORDER BY fetched_at, crawl_id) = 1
)
SELECT crawl_id,
       count(DISTINCT page_no) AS pages,
       max(page_no) - min(page_no) + 1 - count(DISTINCT page_no) AS missing_pages,
       (SELECT count(*) FROM sightings WHERE crawl_id = p.crawl_id) AS entries,
       (SELECT count(DISTINCT (company, id)) FROM sightings
        WHERE crawl_id = p.crawl_id AND id IS NOT NULL) AS distinct_posts,
       (SELECT count(*) FROM discoveries WHERE crawl_id = p.crawl_id) AS new_posts
FROM search_pages AS p
GROUP BY crawl_id
