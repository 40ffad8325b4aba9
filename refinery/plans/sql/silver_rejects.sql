-- Accepted rows that cleaning drops, with the first failed rule.
-- DuckDB dialect, over the input tables registered as views of the same name.
WITH acc AS (
    SELECT *,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$', 1) AS INTEGER) AS t
    FROM measurements
    WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\.csv$')
)
SELECT Age, Height, Weight, TotalMoney, Edu, Sex, Avgbpm, Person_ID, date, Y, t AS _t,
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
            ELSE 'height_range' END AS reason
FROM acc
WHERE NOT (Age IS NOT NULL AND NOT isnan(Age) AND Height IS NOT NULL AND NOT isnan(Height)
       AND Weight IS NOT NULL AND NOT isnan(Weight) AND TotalMoney IS NOT NULL AND NOT isnan(TotalMoney)
       AND Edu IS NOT NULL AND Sex IS NOT NULL AND Avgbpm IS NOT NULL AND NOT isnan(Avgbpm)
       AND Person_ID IS NOT NULL AND date IS NOT NULL AND Y IS NOT NULL AND NOT isnan(Y)
       AND Height BETWEEN 10 AND 90)
