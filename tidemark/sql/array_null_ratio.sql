-- NULL arrays over the items of their enclosing level, for every array of company_records.
SELECT 'COMPLEMENTS.collectivite_territoriale.elus' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE complements.collectivite_territoriale.elus IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE complements.collectivite_territoriale.elus IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'COMPLEMENTS.liste_idcc' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE complements.liste_idcc IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE complements.liste_idcc IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'DIRIGEANTS' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE dirigeants IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE dirigeants IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'FINANCES' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE finances IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE finances IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'TAGS' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE tags IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE tags IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'COORDONNEES_HISTORIQUES' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE coordonnees_historiques IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE coordonnees_historiques IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'COORDONNEES_HISTORIQUES[]' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE inner_arr IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE inner_arr IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(coordonnees_historiques) AS inner_arr FROM company_records)
