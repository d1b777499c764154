-- The full quality report of company_records: one row per reported leaf, in schema order.
SELECT 1 AS ordinal, '_ID' AS column_path, 'Numeric' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(_id) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(_id))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(min(_id) AS DOUBLE) AS min_value, CAST(max(_id) AS DOUBLE) AS max_value, avg(CAST(_id AS DOUBLE)) AS mean_value,
       CAST(min(_id) AS VARCHAR) AS min_exact, CAST(max(_id) AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 2 AS ordinal, 'SIREN' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(siren) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(siren))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(siren)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 3 AS ordinal, 'SIRET' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(siret) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(siret))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(siret)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 4 AS ordinal, 'NOM_RAISON_SOCIALE' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(nom_raison_sociale) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(nom_raison_sociale))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(nom_raison_sociale)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 5 AS ordinal, 'ACTIVITE_PRINCIPALE' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(activite_principale) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(activite_principale))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(activite_principale)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 6 AS ordinal, 'ANNEE_CATEGORIE_ENTREPRISE' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(annee_categorie_entreprise) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(annee_categorie_entreprise))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(annee_categorie_entreprise)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 7 AS ordinal, 'ANNEE_TRANCHE_EFFECTIF_SALARIE' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(annee_tranche_effectif_salarie) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(annee_tranche_effectif_salarie))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(annee_tranche_effectif_salarie)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 8 AS ordinal, 'TRANCHE_EFFECTIF_SALARIE' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(tranche_effectif_salarie) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(tranche_effectif_salarie))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(tranche_effectif_salarie)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 9 AS ordinal, 'CATEGORIE_JURIDIQUE' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(categorie_juridique) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(categorie_juridique))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(categorie_juridique)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 10 AS ordinal, 'DATE_CREATION' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(date_creation) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(date_creation))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(date_creation)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 11 AS ordinal, 'DATE_FERMETURE' AS column_path, 'DateType()' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(date_fermeture) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(date_fermeture))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 12 AS ordinal, 'ETAT_ADMINISTRATIF' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(etat_administratif) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(etat_administratif))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(etat_administratif)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 13 AS ordinal, 'CAPITAL_EUR' AS column_path, 'Numeric' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(capital_eur) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(capital_eur))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(min(capital_eur) AS DOUBLE) AS min_value, CAST(max(capital_eur) AS DOUBLE) AS max_value, avg(CAST(capital_eur AS DOUBLE)) AS mean_value,
       CAST(min(capital_eur) AS VARCHAR) AS min_exact, CAST(max(capital_eur) AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 14 AS ordinal, 'SIEGE.adresse' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE siege.adresse IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE siege.adresse IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 15 AS ordinal, 'SIEGE.code_postal' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE siege.code_postal IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE siege.code_postal IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 16 AS ordinal, 'SIEGE.commune' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE siege.commune IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE siege.commune IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 17 AS ordinal, 'SIEGE.latitude' AS column_path, 'Numeric' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE siege.latitude IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE siege.latitude IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 18 AS ordinal, 'SIEGE.longitude' AS column_path, 'Numeric' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE siege.longitude IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE siege.longitude IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 19 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.code' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE complements.collectivite_territoriale.code IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE complements.collectivite_territoriale.code IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 20 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.code_insee' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE complements.collectivite_territoriale.code_insee IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE complements.collectivite_territoriale.code_insee IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 21 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.elus[].nom' AS column_path, 'String' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE el IS NULL OR el.nom IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.nom IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM (SELECT UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records)
UNION ALL
SELECT 22 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.elus[].prenoms' AS column_path, 'String' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE el IS NULL OR el.prenoms IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.prenoms IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM (SELECT UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records)
UNION ALL
SELECT 23 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.elus[].age' AS column_path, 'Numeric' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE el IS NULL OR el.age IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.age IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM (SELECT UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records)
UNION ALL
SELECT 24 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.elus[].fonction' AS column_path, 'String' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE el IS NULL OR el.fonction IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.fonction IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM (SELECT UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records)
UNION ALL
SELECT 25 AS ordinal, 'COMPLEMENTS.convention_collective_renseignee' AS column_path, 'BooleanType()' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE complements.convention_collective_renseignee IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE complements.convention_collective_renseignee IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 26 AS ordinal, 'COMPLEMENTS.est_entrepreneur_individuel' AS column_path, 'BooleanType()' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE complements.est_entrepreneur_individuel IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE complements.est_entrepreneur_individuel IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 27 AS ordinal, 'COMPLEMENTS.liste_idcc' AS column_path, 'String' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE complements.liste_idcc IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE complements.liste_idcc IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(list_max(list_transform(complements.liste_idcc, lambda x: length(x)))) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 28 AS ordinal, 'DIRIGEANTS[].nom' AS column_path, 'String' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE el IS NULL OR el.nom IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.nom IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM (SELECT UNNEST(dirigeants) AS el FROM company_records)
UNION ALL
SELECT 29 AS ordinal, 'DIRIGEANTS[].prenoms' AS column_path, 'String' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE el IS NULL OR el.prenoms IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.prenoms IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM (SELECT UNNEST(dirigeants) AS el FROM company_records)
UNION ALL
SELECT 30 AS ordinal, 'DIRIGEANTS[].qualite' AS column_path, 'String' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE el IS NULL OR el.qualite IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.qualite IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM (SELECT UNNEST(dirigeants) AS el FROM company_records)
UNION ALL
SELECT 31 AS ordinal, 'DIRIGEANTS[].annee_de_naissance' AS column_path, 'Numeric' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE el IS NULL OR el.annee_de_naissance IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.annee_de_naissance IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM (SELECT UNNEST(dirigeants) AS el FROM company_records)
UNION ALL
SELECT 32 AS ordinal, 'FINANCES[].annee' AS column_path, 'Numeric' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE el IS NULL OR el.annee IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.annee IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM (SELECT UNNEST(finances) AS el FROM company_records)
UNION ALL
SELECT 33 AS ordinal, 'FINANCES[].ca' AS column_path, 'Numeric' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE el IS NULL OR el.ca IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.ca IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM (SELECT UNNEST(finances) AS el FROM company_records)
UNION ALL
SELECT 34 AS ordinal, 'FINANCES[].resultat_net' AS column_path, 'Numeric' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE el IS NULL OR el.resultat_net IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE el IS NULL OR el.resultat_net IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM (SELECT UNNEST(finances) AS el FROM company_records)
UNION ALL
SELECT 35 AS ordinal, 'TAGS' AS column_path, 'String' AS type_label, 1 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE tags IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE tags IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(list_max(list_transform(tags, lambda x: length(x)))) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 36 AS ordinal, 'COORDONNEES_HISTORIQUES[]' AS column_path, 'Numeric' AS type_label, 2 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE inner_arr IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE inner_arr IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, (SELECT min(v) FROM (SELECT UNNEST(inner_arr) AS v FROM (SELECT UNNEST(coordonnees_historiques) AS inner_arr FROM company_records))) AS min_value, (SELECT max(v) FROM (SELECT UNNEST(inner_arr) AS v FROM (SELECT UNNEST(coordonnees_historiques) AS inner_arr FROM company_records))) AS max_value, (SELECT avg(v) FROM (SELECT UNNEST(inner_arr) AS v FROM (SELECT UNNEST(coordonnees_historiques) AS inner_arr FROM company_records))) AS mean_value,
       (SELECT CAST(min(v) AS VARCHAR) FROM (SELECT UNNEST(inner_arr) AS v FROM (SELECT UNNEST(coordonnees_historiques) AS inner_arr FROM company_records))) AS min_exact, (SELECT CAST(max(v) AS VARCHAR) FROM (SELECT UNNEST(inner_arr) AS v FROM (SELECT UNNEST(coordonnees_historiques) AS inner_arr FROM company_records))) AS max_exact
FROM (SELECT UNNEST(coordonnees_historiques) AS inner_arr FROM company_records)
UNION ALL
SELECT 37 AS ordinal, 'IDENTIFIANTS' AS column_path, 'MapType(StringType(), StringType(), True)' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(identifiants) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(identifiants))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 38 AS ordinal, 'DATE_MISE_A_JOUR' AS column_path, 'TimestampType()' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(date_mise_a_jour) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(date_mise_a_jour))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 39 AS ordinal, '_SOURCE' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(_source) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(_source))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(_source)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 40 AS ordinal, '_FILE' AS column_path, 'String' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(_file) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(_file))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(max(length(_file)) AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
UNION ALL
SELECT 41 AS ordinal, '_LANDED_AT' AS column_path, 'TimestampType()' AS type_label, 0 AS array_depth,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(_landed_at) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN (count(*) - count(_landed_at))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio,
       CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value,
       CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM company_records
