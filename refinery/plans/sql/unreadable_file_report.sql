-- Selected paper files that give no page: empty, not UTF-8, or only blank pages.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH selected AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS filename, length, content
    FROM doc_files
    WHERE starts_with(path, '/volumes/papers/')
      AND NOT contains(substr(path, length('/volumes/papers/') + 1), '/')
      AND ends_with(path, '.pdf')
),
decoded AS (
    SELECT path, filename, length, try(decode(content)) AS text FROM selected
)
SELECT path, filename, length,
       CASE WHEN length = 0 THEN 'empty'
            WHEN text IS NULL THEN 'unreadable'
            ELSE 'blank' END AS reason
FROM decoded
WHERE length = 0 OR text IS NULL OR regexp_matches(text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
