SELECT crawl_id, company, page_no, fetched_at, pos,
       e."user".id AS user_id, e."user".screen_name AS username, e.id, e.created_at_datetime,
       e.text, e.lang, e.reply_count, e.retweet_count, e.favorite_count, e.view_count,
       e."user".location, e.hashtags, e.in_reply_to, e.quote, e.quote_count
FROM entries
