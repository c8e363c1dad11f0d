WITH items AS (
    SELECT company, user_id, view_count, Polaridad,
           unnest(['posts', 'topics', 'sentiments', 'locations']) AS subject,
           unnest([month, topic, Sentimiento, location_name]) AS item
    FROM (SELECT *, strftime(created_at_datetime AT TIME ZONE 'UTC', '%Y-%m') AS month FROM served_pages)
)
SELECT company, subject, coalesce(item, 'N/A') AS item,
       count(*) AS posts, count(DISTINCT user_id) AS authors,
       sum(coalesce(view_count, 0))::BIGINT AS views, avg(Polaridad) AS mean_polarity
FROM (FROM items UNION ALL SELECT * REPLACE ('ALL' AS company) FROM items)
GROUP BY ALL
