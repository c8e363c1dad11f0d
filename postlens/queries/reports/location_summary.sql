SELECT company, coalesce(country, 'N/A') AS country,
       coalesce(location_name, 'N/A') AS location_name,
       count(*) AS posts,
       count(*) FILTER (Sentimiento = 'Positivo') AS positivo,
       count(*) FILTER (Sentimiento = 'Neutral') AS neutral,
       count(*) FILTER (Sentimiento = 'Negativo') AS negativo,
       count(*) FILTER (Sentimiento IS NULL) AS unscored
FROM rated_posts LEFT JOIN current_locations USING (company, id)
GROUP BY ALL
