SELECT company, id,
       coalesce(
           list(struct_pack(Sentimiento, Polaridad) ORDER BY Sentimiento, Polaridad)
               FILTER (Sentimiento IS NOT NULL),
           []
       ) AS sentiments,
       count(Sentimiento)::INT AS sentiment_count,
       count(DISTINCT Sentimiento) > 1 AS conflicting
FROM current_posts LEFT JOIN all_sentiments USING (company, id)
GROUP BY company, id
