WITH grid AS (
    FROM unnest([0.75, 0.66, 0.5]::DOUBLE[]) WITH ORDINALITY AS a (min_polarity, i),
         unnest([0.1, 0.2, 0.3]::DOUBLE[]) WITH ORDINALITY AS b (max_neutral, j),
         unnest([-0.3, -0.1, -0.5]::DOUBLE[]) WITH ORDINALITY AS c (negative_below, k)
),
trials AS (
    SELECT *, id % 5 = 0 AS test,
           CASE WHEN pos > greatest(neu, neg) AND Polaridad > min_polarity
                     AND neu <= max_neutral AND pos >= 0.7::DOUBLE THEN 'Positivo'
                WHEN neg > greatest(pos, neu) AND Polaridad < negative_below THEN 'Negativo'
                ELSE 'Neutral'
           END AS tried
    FROM grid LEFT JOIN (FROM current_sentiments JOIN agreed_labels USING (company, id)) ON true
)
SELECT min_polarity, max_neutral, negative_below,
       count(*) FILTER (NOT test AND tried = hand_label) AS train_correct,
       count(*) FILTER (test AND tried = hand_label) AS test_correct,
       count(*) FILTER (test AND Sentimiento = hand_label) AS default_test_correct,
       count(*) FILTER (test) AS test_posts
FROM trials
GROUP BY min_polarity, max_neutral, negative_below, i, j, k
ORDER BY train_correct DESC, i, j, k
LIMIT 1
