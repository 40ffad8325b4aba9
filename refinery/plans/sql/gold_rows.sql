-- Gold rows: accepted, complete rows with plausible height, encoded as doubles, with t.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH acc AS (
    SELECT *,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$', 1) AS INTEGER) AS t
    FROM measurements
    WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$')
)
SELECT Age, Height, Weight, TotalMoney, Avgbpm, Y,
           CASE WHEN Edu = 'MSc' THEN 1.0 ELSE 0.0 END::DOUBLE AS Edu_MSc,
           CASE WHEN Edu = 'Ba' THEN 1.0 ELSE 0.0 END::DOUBLE AS Edu_Ba,
           CASE WHEN Edu = 'PhD' THEN 1.0 ELSE 0.0 END::DOUBLE AS Edu_PhD,
           CASE WHEN Sex = 'M' THEN 1.0 ELSE 0.0 END::DOUBLE AS Sex_M, t
FROM acc
WHERE (Age IS NOT NULL AND NOT isnan(Age) AND Height IS NOT NULL AND NOT isnan(Height)
       AND Weight IS NOT NULL AND NOT isnan(Weight) AND TotalMoney IS NOT NULL AND NOT isnan(TotalMoney)
       AND Edu IS NOT NULL AND Sex IS NOT NULL AND Avgbpm IS NOT NULL AND NOT isnan(Avgbpm)
       AND Person_ID IS NOT NULL AND date IS NOT NULL AND Y IS NOT NULL AND NOT isnan(Y)
       AND Height BETWEEN 10 AND 90)
