-- NULL share of every field of structs held in arrays, over the elements (a NULL element is NULL in every field).
SELECT 'COMPLEMENTS.collectivite_territoriale.elus[].nom' AS column_path, 'String' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE el IS NULL OR el.nom IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.nom IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records)
UNION ALL
SELECT 'COMPLEMENTS.collectivite_territoriale.elus[].prenoms' AS column_path, 'String' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE el IS NULL OR el.prenoms IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.prenoms IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records)
UNION ALL
SELECT 'COMPLEMENTS.collectivite_territoriale.elus[].age' AS column_path, 'Numeric' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE el IS NULL OR el.age IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.age IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records)
UNION ALL
SELECT 'COMPLEMENTS.collectivite_territoriale.elus[].fonction' AS column_path, 'String' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE el IS NULL OR el.fonction IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.fonction IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records)
UNION ALL
SELECT 'DIRIGEANTS[].nom' AS column_path, 'String' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE el IS NULL OR el.nom IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.nom IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(dirigeants) AS el FROM company_records)
UNION ALL
SELECT 'DIRIGEANTS[].prenoms' AS column_path, 'String' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE el IS NULL OR el.prenoms IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.prenoms IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(dirigeants) AS el FROM company_records)
UNION ALL
SELECT 'DIRIGEANTS[].qualite' AS column_path, 'String' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE el IS NULL OR el.qualite IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.qualite IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(dirigeants) AS el FROM company_records)
UNION ALL
SELECT 'DIRIGEANTS[].annee_de_naissance' AS column_path, 'Numeric' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE el IS NULL OR el.annee_de_naissance IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.annee_de_naissance IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(dirigeants) AS el FROM company_records)
UNION ALL
SELECT 'FINANCES[].annee' AS column_path, 'Numeric' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE el IS NULL OR el.annee IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.annee IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(finances) AS el FROM company_records)
UNION ALL
SELECT 'FINANCES[].ca' AS column_path, 'Numeric' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE el IS NULL OR el.ca IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.ca IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(finances) AS el FROM company_records)
UNION ALL
SELECT 'FINANCES[].resultat_net' AS column_path, 'Numeric' AS type_label, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE el IS NULL OR el.resultat_net IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.resultat_net IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM (SELECT UNNEST(finances) AS el FROM company_records)
