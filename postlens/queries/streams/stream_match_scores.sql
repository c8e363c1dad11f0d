SELECT p.row_no, s.row_no AS output_row_no, company, id, created_at_datetime, Sentimiento, Polaridad
FROM posts AS p JOIN all_sentiments AS s USING (company, id)
