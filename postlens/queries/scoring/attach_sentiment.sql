SELECT id, p.row_no, company, created_at_datetime, text,
       s.row_no AS output_row_no, Sentimiento, Polaridad
FROM posts AS p LEFT JOIN all_sentiments AS s USING (company, id)
