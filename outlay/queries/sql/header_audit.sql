-- The verdict on each landed declaration file.
SELECT path, fiscal_year, verdict,
    CASE WHEN verdict = 'bad_header' THEN lines[4] END AS found_header
FROM {{landed_texts}}
