SELECT path,
       count(*) FILTER (is_header) AS headers,
       count(*) FILTER (NOT is_header) AS records,
       count(*) FILTER (NOT is_header AND len(f) <> 15) AS malformed,
       count(*) FILTER (NOT is_header AND regexp_matches(record, '[\r\n]')) AS multi_line,
       count(*) FILTER (
           NOT is_header AND len(f) = 15 AND f[13] <> 'N/A'
           AND try_cast(regexp_extract(f[13], '\A\d+\z') AS BIGINT) IS NULL
       ) AS damaged_parents
FROM raw_fields
GROUP BY path
