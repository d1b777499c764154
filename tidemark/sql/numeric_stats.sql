-- Range and mean of every top-level numeric column of company_records.
SELECT '_ID' AS column_path, CAST(min(_id) AS DOUBLE) AS min_value,
       CAST(max(_id) AS DOUBLE) AS max_value, avg(CAST(_id AS DOUBLE)) AS mean_value,
       CAST(min(_id) AS VARCHAR) AS min_exact, CAST(max(_id) AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 'CAPITAL_EUR' AS column_path, CAST(min(capital_eur) AS DOUBLE) AS min_value,
       CAST(max(capital_eur) AS DOUBLE) AS max_value, avg(CAST(capital_eur AS DOUBLE)) AS mean_value,
       CAST(min(capital_eur) AS VARCHAR) AS min_exact, CAST(max(capital_eur) AS VARCHAR) AS max_exact
FROM company_records
