-- Per dataset and first failed cleaning rule: rows dropped and their percentage of bronze rows.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH acc AS (
    SELECT *,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$', 1) AS INTEGER) AS t
    FROM measurements
    WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$')
),
reasons AS (
    SELECT t,
           CASE WHEN Age IS NULL OR isnan(Age) THEN 'null:Age'
                WHEN Height IS NULL OR isnan(Height) THEN 'null:Height'
                WHEN Weight IS NULL OR isnan(Weight) THEN 'null:Weight'
                WHEN TotalMoney IS NULL OR isnan(TotalMoney) THEN 'null:TotalMoney'
                WHEN Edu IS NULL THEN 'null:Edu'
                WHEN Sex IS NULL THEN 'null:Sex'
                WHEN Avgbpm IS NULL OR isnan(Avgbpm) THEN 'null:Avgbpm'
                WHEN Person_ID IS NULL THEN 'null:Person_ID'
                WHEN date IS NULL THEN 'null:date'
                WHEN Y IS NULL OR isnan(Y) THEN 'null:Y'
                WHEN Height < 10 OR Height > 90 THEN 'height_range'
           END AS reason
    FROM acc
),
totals AS (SELECT t, count(*) AS n_bronze FROM reasons GROUP BY t)
SELECT r.t, r.reason, count(*) AS rows, round_even(100.0::DOUBLE * count(*) / any_value(n_bronze), 2) AS pct_of_bronze
FROM reasons r JOIN totals USING (t)
WHERE r.reason IS NOT NULL
GROUP BY r.t, r.reason
