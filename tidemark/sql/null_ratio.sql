-- NULL count and share of every top-level scalar column of company_records.
SELECT '_ID' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(_id))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'SIREN' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(siren) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(siren))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'SIRET' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(siret) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(siret))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'NOM_RAISON_SOCIALE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(nom_raison_sociale) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(nom_raison_sociale))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'ACTIVITE_PRINCIPALE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(activite_principale) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(activite_principale))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'ANNEE_CATEGORIE_ENTREPRISE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(annee_categorie_entreprise) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(annee_categorie_entreprise))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'ANNEE_TRANCHE_EFFECTIF_SALARIE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(annee_tranche_effectif_salarie) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(annee_tranche_effectif_salarie))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'TRANCHE_EFFECTIF_SALARIE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(tranche_effectif_salarie) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(tranche_effectif_salarie))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'CATEGORIE_JURIDIQUE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(categorie_juridique) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(categorie_juridique))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'DATE_CREATION' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(date_creation) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(date_creation))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'DATE_FERMETURE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(date_fermeture) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(date_fermeture))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'ETAT_ADMINISTRATIF' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(etat_administratif) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(etat_administratif))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'CAPITAL_EUR' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(capital_eur) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(capital_eur))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'IDENTIFIANTS' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(identifiants) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(identifiants))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT 'DATE_MISE_A_JOUR' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(date_mise_a_jour) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(date_mise_a_jour))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT '_SOURCE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(_source) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(_source))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT '_FILE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(_file) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(_file))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
UNION ALL
SELECT '_LANDED_AT' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(_landed_at) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(_landed_at))::DOUBLE / count(*) ELSE 0.0 END AS null_ratio
FROM company_records
