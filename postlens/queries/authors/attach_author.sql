SELECT row_no, company, p.id, user_id, p.username, u.id IS NOT NULL AS known,
       u.username AS known_username, lower(p.username) <> lower(u.username) AS renamed
FROM posts AS p LEFT JOIN known_users AS u ON u.id = user_id
