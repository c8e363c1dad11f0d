WITH negative AS (
    FROM rated_posts LEFT JOIN current_topics USING (company, id)
    WHERE day IS NOT NULL AND Sentimiento = 'Negativo'
),
daily AS (
    SELECT company, day, count(*) AS negatives,
           (SELECT count(*) / 28 FROM negative
            WHERE company = n.company AND day BETWEEN n.day - 28 AND n.day - 1) AS baseline,
           (SELECT id_tema_conversacion FROM negative
            WHERE company = n.company AND day = n.day AND id_tema_conversacion IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_topic_id
    FROM negative AS n
    GROUP BY company, day
)
SELECT * FROM daily WHERE negatives >= 5 AND negatives > 3 * baseline
