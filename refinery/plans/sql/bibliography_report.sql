-- Per file with a bibliography heading line: where the last one is, pages dropped, characters removed.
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
kept AS (
    SELECT filename, page_number, body, string_split(body, chr(10)) AS lines FROM pages WHERE length(body) > 0
),
headings AS (
    SELECT filename, page_number, line
    FROM (SELECT filename, page_number, lines, unnest(generate_series(1, len(lines))) AS line FROM kept)
    WHERE lower(regexp_replace(lines[line], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('references', 'bibliography')
),
last_heading AS (
    SELECT filename, arg_max(page_number, page_number * 1000000 + line) AS heading_page,
           arg_max(line, page_number * 1000000 + line) AS heading_line
    FROM headings GROUP BY filename
),
cut AS (
    SELECT k.filename, h.heading_page, h.heading_line, length(k.body) AS chars,
           CASE WHEN k.page_number < h.heading_page THEN k.body
                WHEN k.page_number = h.heading_page
                THEN regexp_replace(array_to_string(list_slice(k.lines, 1, h.heading_line - 1), chr(10)), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '')
           END AS rest
    FROM kept k JOIN last_heading h USING (filename)
)
SELECT filename, any_value(heading_page)::INTEGER AS heading_page, any_value(heading_line)::INTEGER AS heading_line,
       (count(*) FILTER (WHERE rest IS NULL OR length(rest) = 0))::INTEGER AS pages_dropped,
       (sum(chars) - sum(CASE WHEN length(rest) > 0 THEN length(rest) ELSE 0 END))::BIGINT AS chars_removed
FROM cut
GROUP BY filename
