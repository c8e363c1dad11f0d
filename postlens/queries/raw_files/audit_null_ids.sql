SELECT record_no, path, NULL::BIGINT AS id, 'Null' AS idNull
FROM raw_fields
WHERE NOT is_header AND try_cast(regexp_extract(f[3], '\A\d+\z') AS BIGINT) IS NULL
