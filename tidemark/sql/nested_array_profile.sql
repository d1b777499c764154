-- NULL share of the innermost arrays of arrays of arrays, and range and mean of their numbers.
WITH inner_arrays AS (
    SELECT UNNEST(coordonnees_historiques) AS inner_arr FROM company_records
), vals AS (
    SELECT UNNEST(inner_arr) AS v FROM inner_arrays
)
SELECT 'COORDONNEES_HISTORIQUES[]' AS column_path,
       (SELECT CAST(count(*) AS BIGINT) FROM inner_arrays) AS row_count,
       (SELECT CAST(count(*) FILTER (WHERE inner_arr IS NULL) AS BIGINT) FROM inner_arrays) AS null_count,
       (SELECT CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE inner_arr IS NULL))::DOUBLE / count(*) ELSE 0.0 END FROM inner_arrays) AS null_ratio,
       (SELECT min(v) FROM vals) AS min_value,
       (SELECT max(v) FROM vals) AS max_value,
       (SELECT avg(v) FROM vals) AS mean_value,
       CAST(NULL AS BIGINT) AS max_length
