-- Chunk texts found in two or more files: files, occurrences and the least chunk id.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH selected AS (
    SELECT regexp_extract(path, '[^/]*$') AS filename, string_split(try(decode(content)), chr(12)) AS ps
    FROM doc_files
    WHERE starts_with(path, '/volumes/papers/')
      AND NOT contains(substr(path, length('/volumes/papers/') + 1), '/')
      AND ends_with(path, '.pdf')
      AND length > 0
),
pages AS (
    SELECT filename, page_number, regexp_replace(ps[page_number], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body
    FROM (SELECT filename, ps, unnest(generate_series(1, len(ps))) AS page_number FROM selected WHERE ps IS NOT NULL)
),
words AS (
    SELECT filename, page_number, regexp_split_to_array(body, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS w FROM pages WHERE length(body) > 0
),
chunks AS (
    SELECT filename, page_number, s, array_to_string(list_slice(w, s + 1, s + 150), ' ') AS chunk_text
    FROM (SELECT filename, page_number, w, unnest(generate_series(0, greatest(len(w) - 31, 0), 120)) AS s FROM words)
)
SELECT chunk_text, count(DISTINCT filename) AS files, count(*) AS occurrences,
       min(filename || '_' || page_number || '_' || (s // 120)) AS first_chunk_id
FROM chunks
GROUP BY chunk_text
HAVING count(DISTINCT filename) >= 2
