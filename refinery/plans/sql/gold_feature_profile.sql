-- Per dataset and gold column: n, mean, sample standard deviation, min, max.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH acc AS (
    SELECT *,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$', 1) AS INTEGER) AS t
    FROM measurements
    WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$')
),
gold AS (SELECT Age, Height, Weight, TotalMoney, Avgbpm, Y,
           CASE WHEN Edu = 'MSc' THEN 1.0 ELSE 0.0 END::DOUBLE AS Edu_MSc,
           CASE WHEN Edu = 'Ba' THEN 1.0 ELSE 0.0 END::DOUBLE AS Edu_Ba,
           CASE WHEN Edu = 'PhD' THEN 1.0 ELSE 0.0 END::DOUBLE AS Edu_PhD,
           CASE WHEN Sex = 'M' THEN 1.0 ELSE 0.0 END::DOUBLE AS Sex_M, t FROM acc WHERE (Age IS NOT NULL AND NOT isnan(Age) AND Height IS NOT NULL AND NOT isnan(Height)
       AND Weight IS NOT NULL AND NOT isnan(Weight) AND TotalMoney IS NOT NULL AND NOT isnan(TotalMoney)
       AND Edu IS NOT NULL AND Sex IS NOT NULL AND Avgbpm IS NOT NULL AND NOT isnan(Avgbpm)
       AND Person_ID IS NOT NULL AND date IS NOT NULL AND Y IS NOT NULL AND NOT isnan(Y)
       AND Height BETWEEN 10 AND 90))
    SELECT t, 'Age' AS "column", count(*) AS n, avg(Age) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_samp(Age) END AS stddev, min(Age) AS min, max(Age) AS max FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Height' AS "column", count(*) AS n, avg(Height) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_samp(Height) END AS stddev, min(Height) AS min, max(Height) AS max FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Weight' AS "column", count(*) AS n, avg(Weight) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_samp(Weight) END AS stddev, min(Weight) AS min, max(Weight) AS max FROM gold GROUP BY t
UNION ALL
    SELECT t, 'TotalMoney' AS "column", count(*) AS n, avg(TotalMoney) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_samp(TotalMoney) END AS stddev, min(TotalMoney) AS min, max(TotalMoney) AS max FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Avgbpm' AS "column", count(*) AS n, avg(Avgbpm) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_samp(Avgbpm) END AS stddev, min(Avgbpm) AS min, max(Avgbpm) AS max FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Y' AS "column", count(*) AS n, avg(Y) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_samp(Y) END AS stddev, min(Y) AS min, max(Y) AS max FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Edu_MSc' AS "column", count(*) AS n, avg(Edu_MSc) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_samp(Edu_MSc) END AS stddev, min(Edu_MSc) AS min, max(Edu_MSc) AS max FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Edu_Ba' AS "column", count(*) AS n, avg(Edu_Ba) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_samp(Edu_Ba) END AS stddev, min(Edu_Ba) AS min, max(Edu_Ba) AS max FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Edu_PhD' AS "column", count(*) AS n, avg(Edu_PhD) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_samp(Edu_PhD) END AS stddev, min(Edu_PhD) AS min, max(Edu_PhD) AS max FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Sex_M' AS "column", count(*) AS n, avg(Sex_M) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_samp(Sex_M) END AS stddev, min(Sex_M) AS min, max(Sex_M) AS max FROM gold GROUP BY t
