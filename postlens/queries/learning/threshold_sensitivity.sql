SELECT company, Sentimiento,
       CASE WHEN pos > greatest(neu, neg) AND Polaridad > 0.66::DOUBLE
                 AND neu <= 0.1::DOUBLE AND pos >= 0.6::DOUBLE THEN 'Positivo'
            ELSE Sentimiento
       END AS alternative,
       count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY company) AS share
FROM current_sentiments
GROUP BY 1, 2, 3
