-- Range and per-element mean of every number in the top-level numeric arrays.
SELECT 'COORDONNEES_HISTORIQUES' AS column_path, CAST(count(v) AS BIGINT) AS value_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT UNNEST(inner_arr) AS v
      FROM (SELECT UNNEST(coordonnees_historiques) AS inner_arr FROM company_records))
