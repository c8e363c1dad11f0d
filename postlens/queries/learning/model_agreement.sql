SELECT *, posts / sum(posts) OVER (PARTITION BY lang, hand_label) AS share
FROM (
    SELECT coalesce(nullif(lang, ''), 'N/A') AS lang, hand_label, Sentimiento, count(*) AS posts
    FROM rated_posts JOIN agreed_labels USING (company, id)
    WHERE Sentimiento IS NOT NULL
    GROUP BY ALL
)
