-- The delivered archives with their year and size.
SELECT path AS source_path,
    try_cast(regexp_extract(path, '(?:^|/)([0-9]{4})/[^/]*$', 1) AS BIGINT) AS fiscal_year,
    modified_at,
    length(hex(content)) // 2 AS size_bytes
FROM zip_archives
WHERE ends_with(path, '.zip')
ORDER BY source_path
