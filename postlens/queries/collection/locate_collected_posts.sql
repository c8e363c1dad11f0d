WITH profiles AS (
    SELECT company, id, location, if(location_name IS NULL, NULL, location_id) AS assigned,
           [lower(w) FOR w IN regexp_extract_all(coalesce(location, ''), '[\p{L}\p{N}]+')] AS words
    FROM ranked_copies LEFT JOIN current_locations USING (company, id)
    WHERE staleness = 1
),
places AS (
    SELECT DISTINCT location_id,
           [lower(w) FOR w IN regexp_extract_all(form, '[\p{L}\p{N}]+')] AS words
    FROM (SELECT *, unnest([location_name, concat(location_name, ' ', country)]) AS form FROM locations)
)
SELECT company, id, location,
       coalesce(assigned, if(len(words) > 0 AND count(location_id) = 1, min(location_id), NULL))
           AS location_id,
       CASE WHEN assigned IS NOT NULL THEN 'assigned'
            WHEN len(words) = 0 THEN 'missing'
            WHEN count(places.location_id) = 1 THEN 'resolved'
            WHEN count(places.location_id) > 1 THEN 'ambiguous'
            ELSE 'unknown'
       END AS status
FROM profiles LEFT JOIN places USING (words)
GROUP BY company, id, location, assigned, words
