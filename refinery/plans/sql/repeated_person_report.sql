-- Persons in two or more accepted rows: occurrences, distinct versions, files, landing range.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH acc AS (
    SELECT *,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$', 1) AS INTEGER) AS t
    FROM measurements
    WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$')
)
SELECT Person_ID, count(*) AS occurrences,
       count(DISTINCT {'a': Age, 'h': Height, 'w': Weight, 'm': TotalMoney, 'e': Edu, 's': Sex, 'b': Avgbpm, 'p': Person_ID, 'd': date, 'y': Y}) AS versions,
       count(DISTINCT source_file) AS files, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM acc
WHERE Person_ID IS NOT NULL
GROUP BY Person_ID
HAVING count(*) >= 2
