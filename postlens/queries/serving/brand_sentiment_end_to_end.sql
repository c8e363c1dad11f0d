WITH latest AS (
    SELECT company, text
    FROM collected
    WHERE id IS NOT NULL AND text <> ''
    QUALIFY row_number() OVER (
        PARTITION BY company, id ORDER BY fetched_at DESC, crawl_id DESC, page_no DESC, pos DESC
    ) = 1
)
SELECT company, Sentimiento, count(*) AS posts, avg(Polaridad) AS mean_polarity
FROM latest JOIN text_sentiments USING (text)
GROUP BY ALL
