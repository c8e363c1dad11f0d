SELECT company, day, count(*) AS posts, count(DISTINCT user_id) AS authors,
       count(in_reply_to) AS reply_posts,
       sum(coalesce(reply_count, 0))::BIGINT AS replies,
       sum(coalesce(retweet_count, 0))::BIGINT AS retweets,
       sum(coalesce(favorite_count, 0))::BIGINT AS favorites,
       sum(coalesce(view_count, 0))::BIGINT AS views,
       sum(coalesce(quote_count, 0))::BIGINT AS quotes
FROM current_posts
WHERE day IS NOT NULL
GROUP BY ALL
