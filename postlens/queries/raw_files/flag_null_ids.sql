SELECT *, if(id IS NULL, 'Null', 'Not Null') AS idNull FROM posts
