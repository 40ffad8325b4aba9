-- Accepted rows with their data columns and dataset number.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH acc AS (
    SELECT *,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$', 1) AS INTEGER) AS t
    FROM measurements
    WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$')
)
SELECT Age, Height, Weight, TotalMoney, Edu, Sex, Avgbpm, Person_ID, date, Y, t FROM acc
