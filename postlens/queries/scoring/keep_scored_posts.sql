SELECT * FROM posts SEMI JOIN usable_scores USING (company, id)
