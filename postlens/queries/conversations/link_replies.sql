SELECT r.company, r.id, r.user_id, r.in_reply_to, p.id IS NOT NULL AS parent_found,
       p.user_id AS parent_user_id, p.text AS parent_text,
       (floor(epoch(r.created_at_datetime)) - floor(epoch(p.created_at_datetime)))::BIGINT
           AS delay_seconds
FROM current_posts AS r
LEFT JOIN current_posts AS p ON p.company = r.company AND p.id = r.in_reply_to
WHERE r.in_reply_to IS NOT NULL
