-- Per dataset: missing, malformed and out-of-span record dates.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH acc AS (
    SELECT *,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$', 1) AS INTEGER) AS t
    FROM measurements
    WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$')
),
parsed AS (
    SELECT t, date,
           CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
    FROM acc
)
SELECT t, count(*) AS rows,
       count(*) FILTER (WHERE date IS NULL) AS null_date,
       count(*) FILTER (WHERE date IS NOT NULL AND day IS NULL) AS unparsed,
       count(*) FILTER (WHERE day < DATE '2023-01-01' + INTERVAL (30 * (t - 1)) DAY
                           OR day > DATE '2023-01-01' + INTERVAL (30 * (t - 1) + 29) DAY) AS outside_span,
       min(day) AS min_date, max(day) AS max_date
FROM parsed
GROUP BY t
