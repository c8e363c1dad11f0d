WITH monthly AS (
    SELECT company, date_trunc('month', day) AS start, id_tema_conversacion, topic, count(*) AS n
    FROM current_posts JOIN current_topics USING (company, id)
    WHERE day IS NOT NULL AND topic IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT company, strftime(start, '%Y-%m') AS month, id_tema_conversacion, m.topic,
           m.n AS posts, coalesce(earlier.n, 0) AS previous_posts, m.n - previous_posts AS gain
    FROM monthly AS m
    LEFT JOIN (SELECT * REPLACE (start + INTERVAL 1 MONTH AS start) FROM monthly) AS earlier
        USING (company, start, id_tema_conversacion)
)
SELECT company, month,
       row_number() OVER (
           PARTITION BY company, month ORDER BY gain DESC, id_tema_conversacion
       )::INT AS rank,
       * EXCLUDE (company, month)
FROM gains
WHERE gain > 0
QUALIFY rank <= 3
