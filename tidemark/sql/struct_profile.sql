-- NULL share of every scalar leaf reached through structs only (a NULL parent makes the leaf NULL).
SELECT 'SIEGE.adresse' AS column_path, 'String' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE siege.adresse IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE siege.adresse IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'SIEGE.code_postal' AS column_path, 'String' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE siege.code_postal IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE siege.code_postal IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'SIEGE.commune' AS column_path, 'String' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE siege.commune IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE siege.commune IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'SIEGE.latitude' AS column_path, 'Numeric' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE siege.latitude IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE siege.latitude IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'SIEGE.longitude' AS column_path, 'Numeric' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE siege.longitude IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE siege.longitude IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'COMPLEMENTS.collectivite_territoriale.code' AS column_path, 'String' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE complements.collectivite_territoriale.code IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE complements.collectivite_territoriale.code IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'COMPLEMENTS.collectivite_territoriale.code_insee' AS column_path, 'String' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE complements.collectivite_territoriale.code_insee IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE complements.collectivite_territoriale.code_insee IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'COMPLEMENTS.convention_collective_renseignee' AS column_path, 'BooleanType()' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE complements.convention_collective_renseignee IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE complements.convention_collective_renseignee IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'COMPLEMENTS.est_entrepreneur_individuel' AS column_path, 'BooleanType()' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE complements.est_entrepreneur_individuel IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE complements.est_entrepreneur_individuel IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
