SELECT company,
       min(created_at_datetime) AS oldest_at,
       coalesce(strftime(oldest_at AT TIME ZONE 'UTC', '%Y-%m-%d'), '2024-12-31') AS cursor_day,
       strftime(cursor_day::DATE - 1, '%Y-%m-%d') AS fallback_day,
       keyword || ' until:' || cursor_day AS next_search,
       keyword || ' until:' || fallback_day AS fallback_search
FROM companies LEFT JOIN posts USING (company)
GROUP BY company, keyword
