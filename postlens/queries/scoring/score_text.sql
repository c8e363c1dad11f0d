SELECT row_no, id, pos AS positive, neu AS neutral, neg AS negative, pos IS NULL AS failed,
       CASE WHEN failed THEN 'text is null or empty' END AS error
FROM posts LEFT JOIN text_scores USING (text)
