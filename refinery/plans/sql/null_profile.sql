-- Per dataset and raw column: rows, NULLs, NaNs and blank texts.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH acc AS (
    SELECT *,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$', 1) AS INTEGER) AS t
    FROM measurements
    WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$')
)
    SELECT t, 'Age' AS "column", count(*) AS rows, count(*) FILTER (WHERE Age IS NULL) AS nulls,
           count(*) FILTER (WHERE isnan(Age)) AS nans, 0::BIGINT AS blanks FROM acc GROUP BY t
UNION ALL
    SELECT t, 'Height' AS "column", count(*) AS rows, count(*) FILTER (WHERE Height IS NULL) AS nulls,
           count(*) FILTER (WHERE isnan(Height)) AS nans, 0::BIGINT AS blanks FROM acc GROUP BY t
UNION ALL
    SELECT t, 'Weight' AS "column", count(*) AS rows, count(*) FILTER (WHERE Weight IS NULL) AS nulls,
           count(*) FILTER (WHERE isnan(Weight)) AS nans, 0::BIGINT AS blanks FROM acc GROUP BY t
UNION ALL
    SELECT t, 'TotalMoney' AS "column", count(*) AS rows, count(*) FILTER (WHERE TotalMoney IS NULL) AS nulls,
           count(*) FILTER (WHERE isnan(TotalMoney)) AS nans, 0::BIGINT AS blanks FROM acc GROUP BY t
UNION ALL
    SELECT t, 'Edu' AS "column", count(*) AS rows, count(*) FILTER (WHERE Edu IS NULL) AS nulls,
           0::BIGINT AS nans, count(*) FILTER (WHERE regexp_matches(Edu, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blanks FROM acc GROUP BY t
UNION ALL
    SELECT t, 'Sex' AS "column", count(*) AS rows, count(*) FILTER (WHERE Sex IS NULL) AS nulls,
           0::BIGINT AS nans, count(*) FILTER (WHERE regexp_matches(Sex, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blanks FROM acc GROUP BY t
UNION ALL
    SELECT t, 'Avgbpm' AS "column", count(*) AS rows, count(*) FILTER (WHERE Avgbpm IS NULL) AS nulls,
           count(*) FILTER (WHERE isnan(Avgbpm)) AS nans, 0::BIGINT AS blanks FROM acc GROUP BY t
UNION ALL
    SELECT t, 'Person_ID' AS "column", count(*) AS rows, count(*) FILTER (WHERE Person_ID IS NULL) AS nulls,
           0::BIGINT AS nans, count(*) FILTER (WHERE regexp_matches(Person_ID, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blanks FROM acc GROUP BY t
UNION ALL
    SELECT t, 'date' AS "column", count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS nulls,
           0::BIGINT AS nans, count(*) FILTER (WHERE regexp_matches(date, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blanks FROM acc GROUP BY t
UNION ALL
    SELECT t, 'Y' AS "column", count(*) AS rows, count(*) FILTER (WHERE Y IS NULL) AS nulls,
           count(*) FILTER (WHERE isnan(Y)) AS nans, 0::BIGINT AS blanks FROM acc GROUP BY t
