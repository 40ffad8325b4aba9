-- Per selected file that decodes as UTF-8: pages, kept and blank pages, words, chunks, characters.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH selected AS (
    SELECT regexp_extract(path, '[^/]*$') AS filename, try(decode(content)) AS text
    FROM doc_files
    WHERE starts_with(path, '/volumes/papers/')
      AND NOT contains(substr(path, length('/volumes/papers/') + 1), '/')
      AND ends_with(path, '.pdf')
),
pages AS (
    SELECT filename, len(string_split(text, chr(12))) AS total_pages,
           unnest(string_split(text, chr(12))) AS page
    FROM selected
    WHERE text IS NOT NULL
),
stripped AS (
    SELECT filename, total_pages, regexp_replace(page, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body FROM pages
),
counted AS (
    SELECT filename, total_pages, body,
           CASE WHEN length(body) > 0 THEN len(regexp_split_to_array(body, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) ELSE 0 END AS words
    FROM stripped
)
SELECT filename, any_value(total_pages)::INTEGER AS total_pages,
       count(*) FILTER (WHERE length(body) > 0) AS kept_pages,
       count(*) FILTER (WHERE length(body) = 0) AS blank_pages,
       sum(words)::BIGINT AS words,
       sum(CASE WHEN words > 0 THEN greatest(1, ceil((words - 30) / 120.0)) ELSE 0 END)::BIGINT AS chunks,
       sum(length(body))::BIGINT AS chars
FROM counted
GROUP BY filename
