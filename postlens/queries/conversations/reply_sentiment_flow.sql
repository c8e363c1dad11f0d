SELECT r.company, p.Sentimiento AS parent_sentiment, r.Sentimiento AS reply_sentiment,
       count(*) AS replies, avg(r.Polaridad - p.Polaridad) AS mean_shift
FROM rated_posts AS r JOIN rated_posts AS p ON p.company = r.company AND p.id = r.in_reply_to
WHERE r.id <> p.id AND r.Sentimiento IS NOT NULL AND p.Sentimiento IS NOT NULL
GROUP BY ALL
