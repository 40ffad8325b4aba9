-- Asked questions (trimmed, blank ones left out) with the unit-length 64-bucket hashing embedding:
-- each word adds 1 to bucket (first 8 hex digits of md5(word)) mod 64; stored as 32-bit floats.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH asked AS (
    SELECT question_id, asked_at, regexp_replace(text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text
    FROM questions WHERE text IS NOT NULL
),
kept AS (SELECT * FROM asked WHERE length(text) > 0),
words AS (SELECT question_id, unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM kept),
counts AS (
    SELECT question_id, CAST(('0x' || substr(md5(word), 1, 8)) AS BIGINT) % 64 AS bucket, count(*)::DOUBLE AS c
    FROM words GROUP BY ALL
),
dense AS (
    SELECT k.question_id, b.bucket, coalesce(c.c, 0.0) AS c
    FROM kept k CROSS JOIN (SELECT unnest(generate_series(0, 63)) AS bucket) b
    LEFT JOIN counts c ON c.question_id = k.question_id AND c.bucket = b.bucket
),
vectors AS (
    SELECT question_id, list(c ORDER BY bucket) AS v, sqrt(sum(c * c)) AS norm FROM dense GROUP BY question_id
)
SELECT k.question_id, k.asked_at, k.text,
       list_transform(v.v, lambda x: CAST(CASE WHEN v.norm > 0 THEN x / v.norm ELSE x END AS FLOAT)) AS embedding
FROM kept k JOIN vectors v USING (question_id)
