SELECT company, min(created_at_datetime) AS oldest_at,
       strftime(oldest_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS cursor_day,
       keyword || ' until:' || cursor_day AS next_search
FROM collected LEFT JOIN companies USING (company)
WHERE created_at_datetime IS NOT NULL
GROUP BY company, keyword
