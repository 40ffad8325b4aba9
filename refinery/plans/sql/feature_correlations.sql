-- Pearson correlation of every pair of gold columns per dataset.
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
    SELECT t, 'Age' AS column_a, 'Height' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Age) > 0 AND stddev_pop(Height) > 0 THEN corr(Age, Height) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Age' AS column_a, 'Weight' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Age) > 0 AND stddev_pop(Weight) > 0 THEN corr(Age, Weight) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Age' AS column_a, 'TotalMoney' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Age) > 0 AND stddev_pop(TotalMoney) > 0 THEN corr(Age, TotalMoney) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Age' AS column_a, 'Avgbpm' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Age) > 0 AND stddev_pop(Avgbpm) > 0 THEN corr(Age, Avgbpm) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Age' AS column_a, 'Y' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Age) > 0 AND stddev_pop(Y) > 0 THEN corr(Age, Y) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Age' AS column_a, 'Edu_MSc' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Age) > 0 AND stddev_pop(Edu_MSc) > 0 THEN corr(Age, Edu_MSc) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Age' AS column_a, 'Edu_Ba' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Age) > 0 AND stddev_pop(Edu_Ba) > 0 THEN corr(Age, Edu_Ba) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Age' AS column_a, 'Edu_PhD' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Age) > 0 AND stddev_pop(Edu_PhD) > 0 THEN corr(Age, Edu_PhD) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Age' AS column_a, 'Sex_M' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Age) > 0 AND stddev_pop(Sex_M) > 0 THEN corr(Age, Sex_M) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Height' AS column_a, 'Weight' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Height) > 0 AND stddev_pop(Weight) > 0 THEN corr(Height, Weight) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Height' AS column_a, 'TotalMoney' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Height) > 0 AND stddev_pop(TotalMoney) > 0 THEN corr(Height, TotalMoney) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Height' AS column_a, 'Avgbpm' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Height) > 0 AND stddev_pop(Avgbpm) > 0 THEN corr(Height, Avgbpm) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Height' AS column_a, 'Y' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Height) > 0 AND stddev_pop(Y) > 0 THEN corr(Height, Y) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Height' AS column_a, 'Edu_MSc' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Height) > 0 AND stddev_pop(Edu_MSc) > 0 THEN corr(Height, Edu_MSc) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Height' AS column_a, 'Edu_Ba' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Height) > 0 AND stddev_pop(Edu_Ba) > 0 THEN corr(Height, Edu_Ba) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Height' AS column_a, 'Edu_PhD' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Height) > 0 AND stddev_pop(Edu_PhD) > 0 THEN corr(Height, Edu_PhD) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Height' AS column_a, 'Sex_M' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Height) > 0 AND stddev_pop(Sex_M) > 0 THEN corr(Height, Sex_M) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Weight' AS column_a, 'TotalMoney' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Weight) > 0 AND stddev_pop(TotalMoney) > 0 THEN corr(Weight, TotalMoney) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Weight' AS column_a, 'Avgbpm' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Weight) > 0 AND stddev_pop(Avgbpm) > 0 THEN corr(Weight, Avgbpm) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Weight' AS column_a, 'Y' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Weight) > 0 AND stddev_pop(Y) > 0 THEN corr(Weight, Y) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Weight' AS column_a, 'Edu_MSc' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Weight) > 0 AND stddev_pop(Edu_MSc) > 0 THEN corr(Weight, Edu_MSc) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Weight' AS column_a, 'Edu_Ba' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Weight) > 0 AND stddev_pop(Edu_Ba) > 0 THEN corr(Weight, Edu_Ba) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Weight' AS column_a, 'Edu_PhD' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Weight) > 0 AND stddev_pop(Edu_PhD) > 0 THEN corr(Weight, Edu_PhD) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Weight' AS column_a, 'Sex_M' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Weight) > 0 AND stddev_pop(Sex_M) > 0 THEN corr(Weight, Sex_M) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'TotalMoney' AS column_a, 'Avgbpm' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(TotalMoney) > 0 AND stddev_pop(Avgbpm) > 0 THEN corr(TotalMoney, Avgbpm) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'TotalMoney' AS column_a, 'Y' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(TotalMoney) > 0 AND stddev_pop(Y) > 0 THEN corr(TotalMoney, Y) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'TotalMoney' AS column_a, 'Edu_MSc' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(TotalMoney) > 0 AND stddev_pop(Edu_MSc) > 0 THEN corr(TotalMoney, Edu_MSc) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'TotalMoney' AS column_a, 'Edu_Ba' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(TotalMoney) > 0 AND stddev_pop(Edu_Ba) > 0 THEN corr(TotalMoney, Edu_Ba) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'TotalMoney' AS column_a, 'Edu_PhD' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(TotalMoney) > 0 AND stddev_pop(Edu_PhD) > 0 THEN corr(TotalMoney, Edu_PhD) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'TotalMoney' AS column_a, 'Sex_M' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(TotalMoney) > 0 AND stddev_pop(Sex_M) > 0 THEN corr(TotalMoney, Sex_M) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Avgbpm' AS column_a, 'Y' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Avgbpm) > 0 AND stddev_pop(Y) > 0 THEN corr(Avgbpm, Y) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Avgbpm' AS column_a, 'Edu_MSc' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Avgbpm) > 0 AND stddev_pop(Edu_MSc) > 0 THEN corr(Avgbpm, Edu_MSc) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Avgbpm' AS column_a, 'Edu_Ba' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Avgbpm) > 0 AND stddev_pop(Edu_Ba) > 0 THEN corr(Avgbpm, Edu_Ba) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Avgbpm' AS column_a, 'Edu_PhD' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Avgbpm) > 0 AND stddev_pop(Edu_PhD) > 0 THEN corr(Avgbpm, Edu_PhD) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Avgbpm' AS column_a, 'Sex_M' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Avgbpm) > 0 AND stddev_pop(Sex_M) > 0 THEN corr(Avgbpm, Sex_M) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Y' AS column_a, 'Edu_MSc' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Y) > 0 AND stddev_pop(Edu_MSc) > 0 THEN corr(Y, Edu_MSc) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Y' AS column_a, 'Edu_Ba' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Y) > 0 AND stddev_pop(Edu_Ba) > 0 THEN corr(Y, Edu_Ba) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Y' AS column_a, 'Edu_PhD' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Y) > 0 AND stddev_pop(Edu_PhD) > 0 THEN corr(Y, Edu_PhD) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Y' AS column_a, 'Sex_M' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Y) > 0 AND stddev_pop(Sex_M) > 0 THEN corr(Y, Sex_M) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Edu_MSc' AS column_a, 'Edu_Ba' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Edu_MSc) > 0 AND stddev_pop(Edu_Ba) > 0 THEN corr(Edu_MSc, Edu_Ba) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Edu_MSc' AS column_a, 'Edu_PhD' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Edu_MSc) > 0 AND stddev_pop(Edu_PhD) > 0 THEN corr(Edu_MSc, Edu_PhD) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Edu_MSc' AS column_a, 'Sex_M' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Edu_MSc) > 0 AND stddev_pop(Sex_M) > 0 THEN corr(Edu_MSc, Sex_M) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Edu_Ba' AS column_a, 'Edu_PhD' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Edu_Ba) > 0 AND stddev_pop(Edu_PhD) > 0 THEN corr(Edu_Ba, Edu_PhD) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Edu_Ba' AS column_a, 'Sex_M' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Edu_Ba) > 0 AND stddev_pop(Sex_M) > 0 THEN corr(Edu_Ba, Sex_M) END AS r FROM gold GROUP BY t
UNION ALL
    SELECT t, 'Edu_PhD' AS column_a, 'Sex_M' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(Edu_PhD) > 0 AND stddev_pop(Sex_M) > 0 THEN corr(Edu_PhD, Sex_M) END AS r FROM gold GROUP BY t
