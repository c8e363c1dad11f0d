WITH incoming AS (
    SELECT company, id, * EXCLUDE (company, id, crawl_id, page_no, fetched_at, pos)
    FROM collected
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company, id ORDER BY fetched_at DESC, crawl_id DESC, page_no DESC, pos DESC
    ) = 1
)
SELECT incoming.*, if(row_no IS NULL, 'inserted', 'updated') AS action
FROM incoming LEFT JOIN current_posts USING (company, id)
UNION ALL BY NAME
SELECT * EXCLUDE (row_no, day, month), 'kept' AS action
FROM current_posts ANTI JOIN incoming USING (company, id)
