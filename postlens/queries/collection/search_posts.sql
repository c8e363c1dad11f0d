SELECT c.company AS searched_company, row_no, p.company, id, created_at_datetime, text
FROM posts AS p JOIN companies AS c ON contains(lower(text), lower(keyword))
WHERE created_at_datetime < TIMESTAMPTZ '2024-07-01 00:00:00+00'
