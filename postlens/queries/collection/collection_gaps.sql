WITH covered AS (
    SELECT DISTINCT company, (created_at_datetime AT TIME ZONE 'UTC')::DATE AS day FROM posts
)
SELECT company, a.day + 1 AS first_day, min(b.day) - 1 AS last_day,
       (min(b.day) - a.day - 1)::INT AS days,
       keyword || ' until:' || strftime(min(b.day), '%Y-%m-%d') AS search
FROM companies JOIN covered AS a USING (company) JOIN covered AS b USING (company)
WHERE b.day > a.day
GROUP BY company, keyword, a.day
HAVING days > 0
