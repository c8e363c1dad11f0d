WITH pieces AS (
    SELECT company, id, Sentimiento,
           unnest(regexp_split_to_array(lower(text), '[\p{Z}\t-\r\x85]')) AS piece
    FROM rated_posts
    WHERE Sentimiento IS NOT NULL
),
words AS (
    SELECT DISTINCT company, id, Sentimiento, unnest(regexp_extract_all(piece, '\p{L}+')) AS word
    FROM pieces
    WHERE NOT regexp_matches(piece, '^(@|#|http)')
)
SELECT company, Sentimiento,
       row_number() OVER (
           PARTITION BY company, Sentimiento ORDER BY count(*) DESC, word
       )::INT AS rank,
       word, count(*) AS posts
FROM words
WHERE length(word) >= 4
GROUP BY company, Sentimiento, word
QUALIFY rank <= 50
