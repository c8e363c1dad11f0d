SELECT * EXCLUDE (month) FROM serving_posts
