SELECT * EXCLUDE (record_no) FROM listed_raw_posts
