-- One row per landing file: name check, dataset number, rows, arrival, days late.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH files AS (
    SELECT source_file, count(*) AS rows, max(landed_at) AS landed_at FROM measurements GROUP BY source_file
), named AS (
    SELECT *, regexp_extract(source_file, '[^/]*$') AS file_name FROM files
), numbered AS (
    SELECT *, CASE WHEN regexp_matches(file_name, '^dataset([0-9]+)\.csv$')
                   THEN CAST(regexp_extract(file_name, '^dataset([0-9]+)\.csv$', 1) AS INTEGER) END AS t
    FROM named
)
SELECT source_file, file_name, t IS NOT NULL AS accepted, t, rows, landed_at,
       CAST(floor((epoch_us(landed_at) - (1672531200 + 86400 * 30 * t::BIGINT) * 1000000) / 86400000000.0) AS INTEGER) AS days_late
FROM numbered
