-- Per answered question: trimmed text, its top-5 chunk ids in rank order, their texts joined by blank lines, total words.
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
page_words AS (
    SELECT filename, page_number, regexp_split_to_array(body, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS w FROM pages WHERE length(body) > 0
),
chunks AS (
    SELECT filename || '_' || page_number || '_' || (s // 120) AS chunk_id,
           array_to_string(list_slice(w, s + 1, s + 150), ' ') AS chunk_text,
           least(150, len(w) - s) AS word_count
    FROM (SELECT filename, page_number, w, unnest(generate_series(0, greatest(len(w) - 31, 0), 120)) AS s FROM page_words)
),
asked AS (
    SELECT question_id, regexp_replace(text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text FROM questions WHERE text IS NOT NULL
),
texts AS (
    SELECT 'q' AS kind, CAST(question_id AS VARCHAR) AS id, text FROM asked WHERE length(text) > 0
    UNION ALL
    SELECT 'c' AS kind, chunk_id AS id, chunk_text AS text FROM chunks
),
words AS (SELECT kind, id, unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM texts),
counts AS (
    SELECT kind, id, CAST(('0x' || substr(md5(word), 1, 8)) AS BIGINT) % 64 AS bucket, count(*)::DOUBLE AS c
    FROM words GROUP BY ALL
),
dense AS (
    SELECT t.kind, t.id, b.bucket, coalesce(c.c, 0.0) AS c
    FROM texts t CROSS JOIN (SELECT unnest(generate_series(0, 63)) AS bucket) b
    LEFT JOIN counts c ON c.kind = t.kind AND c.id = t.id AND c.bucket = b.bucket
),
vectors AS (
    SELECT kind, id, list(c ORDER BY bucket) AS v, sqrt(sum(c * c)) AS norm FROM dense GROUP BY kind, id
),
unit AS (
    SELECT kind, id,
           list_transform(v, lambda x: CAST(CAST(CASE WHEN norm > 0 THEN x / norm ELSE x END AS FLOAT) AS DOUBLE)) AS u
    FROM vectors
),
scored AS (
    SELECT CAST(q.id AS BIGINT) AS question_id, c.id AS chunk_id, list_dot_product(q.u, c.u) AS score
    FROM unit q JOIN unit c ON q.kind = 'q' AND c.kind = 'c'
),
ranked AS (
    SELECT question_id, chunk_id, score,
           CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id) AS INTEGER) AS rank
    FROM scored
)
SELECT r.question_id, any_value(a.text) AS question,
       list(r.chunk_id ORDER BY r.rank) AS chunk_ids,
       string_agg(c.chunk_text, chr(10) || chr(10) ORDER BY r.rank) AS context,
       sum(c.word_count)::BIGINT AS n_words
FROM ranked r JOIN chunks c USING (chunk_id) JOIN asked a USING (question_id)
WHERE r.rank <= 5
GROUP BY r.question_id
