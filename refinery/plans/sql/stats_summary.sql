-- Per dataset: layer counts, least-squares MSE by sequential elimination, variance estimate.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH acc AS (
    SELECT *,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$', 1) AS INTEGER) AS t
    FROM measurements
    WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$')
),
flagged AS (
    SELECT t, (Age IS NOT NULL AND NOT isnan(Age) AND Height IS NOT NULL AND NOT isnan(Height)
       AND Weight IS NOT NULL AND NOT isnan(Weight) AND TotalMoney IS NOT NULL AND NOT isnan(TotalMoney)
       AND Edu IS NOT NULL AND Sex IS NOT NULL AND Avgbpm IS NOT NULL AND NOT isnan(Avgbpm)
       AND Person_ID IS NOT NULL AND date IS NOT NULL AND Y IS NOT NULL AND NOT isnan(Y)
       AND Height BETWEEN 10 AND 90) AS keep,
           Age, Height, Weight, TotalMoney, Avgbpm, Y,
           CASE WHEN Edu = 'MSc' THEN 1.0 ELSE 0.0 END::DOUBLE AS Edu_MSc,
           CASE WHEN Edu = 'Ba' THEN 1.0 ELSE 0.0 END::DOUBLE AS Edu_Ba,
           CASE WHEN Edu = 'PhD' THEN 1.0 ELSE 0.0 END::DOUBLE AS Edu_PhD,
           CASE WHEN Sex = 'M' THEN 1.0 ELSE 0.0 END::DOUBLE AS Sex_M
    FROM acc
),
counts AS (
    SELECT t, count(*) AS n_bronze, count(*) FILTER (WHERE keep) AS n_silver FROM flagged GROUP BY t
),
gold AS (
    SELECT row_number() OVER () AS rid, * FROM flagged WHERE keep
),
long AS (
    UNPIVOT (SELECT rid, t, Age, Height, Weight, TotalMoney, Avgbpm, Edu_MSc, Edu_Ba, Edu_PhD, Sex_M, Y FROM gold)
    ON Age, Height, Weight, TotalMoney, Avgbpm, Edu_MSc, Edu_Ba, Edu_PhD, Sex_M, Y INTO NAME col VALUE val
),
cov AS MATERIALIZED (
    SELECT a.t, a.col AS i, b.col AS j, covar_pop(a.val, b.val) AS v
    FROM long a JOIN long b ON a.rid = b.rid
    GROUP BY ALL
),
s1 AS MATERIALIZED (
    SELECT m.t, m.i, m.j,
           CASE WHEN p.v > 1e-10 * o.v THEN m.v - a.v * b.v / p.v ELSE m.v END AS v
    FROM cov m
    JOIN cov a ON a.t = m.t AND a.i = m.i AND a.j = 'Age'
    JOIN cov b ON b.t = m.t AND b.i = 'Age' AND b.j = m.j
    JOIN cov p ON p.t = m.t AND p.i = 'Age' AND p.j = 'Age'
    JOIN cov o ON o.t = m.t AND o.i = 'Age' AND o.j = 'Age'
),
s2 AS MATERIALIZED (
    SELECT m.t, m.i, m.j,
           CASE WHEN p.v > 1e-10 * o.v THEN m.v - a.v * b.v / p.v ELSE m.v END AS v
    FROM s1 m
    JOIN s1 a ON a.t = m.t AND a.i = m.i AND a.j = 'Height'
    JOIN s1 b ON b.t = m.t AND b.i = 'Height' AND b.j = m.j
    JOIN s1 p ON p.t = m.t AND p.i = 'Height' AND p.j = 'Height'
    JOIN cov o ON o.t = m.t AND o.i = 'Height' AND o.j = 'Height'
),
s3 AS MATERIALIZED (
    SELECT m.t, m.i, m.j,
           CASE WHEN p.v > 1e-10 * o.v THEN m.v - a.v * b.v / p.v ELSE m.v END AS v
    FROM s2 m
    JOIN s2 a ON a.t = m.t AND a.i = m.i AND a.j = 'Weight'
    JOIN s2 b ON b.t = m.t AND b.i = 'Weight' AND b.j = m.j
    JOIN s2 p ON p.t = m.t AND p.i = 'Weight' AND p.j = 'Weight'
    JOIN cov o ON o.t = m.t AND o.i = 'Weight' AND o.j = 'Weight'
),
s4 AS MATERIALIZED (
    SELECT m.t, m.i, m.j,
           CASE WHEN p.v > 1e-10 * o.v THEN m.v - a.v * b.v / p.v ELSE m.v END AS v
    FROM s3 m
    JOIN s3 a ON a.t = m.t AND a.i = m.i AND a.j = 'TotalMoney'
    JOIN s3 b ON b.t = m.t AND b.i = 'TotalMoney' AND b.j = m.j
    JOIN s3 p ON p.t = m.t AND p.i = 'TotalMoney' AND p.j = 'TotalMoney'
    JOIN cov o ON o.t = m.t AND o.i = 'TotalMoney' AND o.j = 'TotalMoney'
),
s5 AS MATERIALIZED (
    SELECT m.t, m.i, m.j,
           CASE WHEN p.v > 1e-10 * o.v THEN m.v - a.v * b.v / p.v ELSE m.v END AS v
    FROM s4 m
    JOIN s4 a ON a.t = m.t AND a.i = m.i AND a.j = 'Avgbpm'
    JOIN s4 b ON b.t = m.t AND b.i = 'Avgbpm' AND b.j = m.j
    JOIN s4 p ON p.t = m.t AND p.i = 'Avgbpm' AND p.j = 'Avgbpm'
    JOIN cov o ON o.t = m.t AND o.i = 'Avgbpm' AND o.j = 'Avgbpm'
),
s6 AS MATERIALIZED (
    SELECT m.t, m.i, m.j,
           CASE WHEN p.v > 1e-10 * o.v THEN m.v - a.v * b.v / p.v ELSE m.v END AS v
    FROM s5 m
    JOIN s5 a ON a.t = m.t AND a.i = m.i AND a.j = 'Edu_MSc'
    JOIN s5 b ON b.t = m.t AND b.i = 'Edu_MSc' AND b.j = m.j
    JOIN s5 p ON p.t = m.t AND p.i = 'Edu_MSc' AND p.j = 'Edu_MSc'
    JOIN cov o ON o.t = m.t AND o.i = 'Edu_MSc' AND o.j = 'Edu_MSc'
),
s7 AS MATERIALIZED (
    SELECT m.t, m.i, m.j,
           CASE WHEN p.v > 1e-10 * o.v THEN m.v - a.v * b.v / p.v ELSE m.v END AS v
    FROM s6 m
    JOIN s6 a ON a.t = m.t AND a.i = m.i AND a.j = 'Edu_Ba'
    JOIN s6 b ON b.t = m.t AND b.i = 'Edu_Ba' AND b.j = m.j
    JOIN s6 p ON p.t = m.t AND p.i = 'Edu_Ba' AND p.j = 'Edu_Ba'
    JOIN cov o ON o.t = m.t AND o.i = 'Edu_Ba' AND o.j = 'Edu_Ba'
),
s8 AS MATERIALIZED (
    SELECT m.t, m.i, m.j,
           CASE WHEN p.v > 1e-10 * o.v THEN m.v - a.v * b.v / p.v ELSE m.v END AS v
    FROM s7 m
    JOIN s7 a ON a.t = m.t AND a.i = m.i AND a.j = 'Edu_PhD'
    JOIN s7 b ON b.t = m.t AND b.i = 'Edu_PhD' AND b.j = m.j
    JOIN s7 p ON p.t = m.t AND p.i = 'Edu_PhD' AND p.j = 'Edu_PhD'
    JOIN cov o ON o.t = m.t AND o.i = 'Edu_PhD' AND o.j = 'Edu_PhD'
),
s9 AS MATERIALIZED (
    SELECT m.t, m.i, m.j,
           CASE WHEN p.v > 1e-10 * o.v THEN m.v - a.v * b.v / p.v ELSE m.v END AS v
    FROM s8 m
    JOIN s8 a ON a.t = m.t AND a.i = m.i AND a.j = 'Sex_M'
    JOIN s8 b ON b.t = m.t AND b.i = 'Sex_M' AND b.j = m.j
    JOIN s8 p ON p.t = m.t AND p.i = 'Sex_M' AND p.j = 'Sex_M'
    JOIN cov o ON o.t = m.t AND o.i = 'Sex_M' AND o.j = 'Sex_M'
),
fit AS (
    SELECT t, greatest(v, 0) AS mse FROM s9 WHERE i = 'Y' AND j = 'Y'
),
stats AS (
    SELECT c.t::INTEGER AS t, c.n_bronze, c.n_silver, c.n_silver AS n_gold,
           round_even(100.0::DOUBLE * c.n_silver / c.n_bronze, 2) AS pct_silver,
           CASE WHEN c.n_silver > 0 THEN round_even(f.mse, 4) END AS mse,
           CASE WHEN c.n_silver > 9 THEN round_even(round_even(f.mse, 4) * c.n_silver / (c.n_silver - 9), 4) END AS var_estimate,
           c.t::DOUBLE AS true_variance
    FROM counts c LEFT JOIN fit f USING (t)
)
SELECT * FROM stats ORDER BY t
