-- Every raw Edu and Sex value per dataset with its count and whether it is known.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH acc AS (
    SELECT *,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$', 1) AS INTEGER) AS t
    FROM measurements
    WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$')
),
vals AS (
    SELECT t, 'Edu' AS "column", Edu AS value FROM acc
    UNION ALL
    SELECT t, 'Sex' AS "column", Sex AS value FROM acc
)
SELECT t, "column", value, count(*) AS rows,
       CASE WHEN value IS NULL THEN NULL
            WHEN "column" = 'Edu' THEN value IN ('MSc', 'Ba', 'PhD')
            ELSE value IN ('M', 'F') END AS known
FROM vals
GROUP BY ALL
