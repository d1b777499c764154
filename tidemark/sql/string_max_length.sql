-- Longest value, in characters, of every top-level string column of company_records.
SELECT 'SIREN' AS column_path, CAST(max(length(siren)) AS BIGINT) AS max_length FROM company_records
UNION ALL
SELECT 'SIRET' AS column_path, CAST(max(length(siret)) AS BIGINT) AS max_length FROM company_records
UNION ALL
SELECT 'NOM_RAISON_SOCIALE' AS column_path, CAST(max(length(nom_raison_sociale)) AS BIGINT) AS max_length FROM company_records
UNION ALL
SELECT 'ACTIVITE_PRINCIPALE' AS column_path, CAST(max(length(activite_principale)) AS BIGINT) AS max_length FROM company_records
UNION ALL
SELECT 'ANNEE_CATEGORIE_ENTREPRISE' AS column_path, CAST(max(length(annee_categorie_entreprise)) AS BIGINT) AS max_length FROM company_records
UNION ALL
SELECT 'ANNEE_TRANCHE_EFFECTIF_SALARIE' AS column_path, CAST(max(length(annee_tranche_effectif_salarie)) AS BIGINT) AS max_length FROM company_records
UNION ALL
SELECT 'TRANCHE_EFFECTIF_SALARIE' AS column_path, CAST(max(length(tranche_effectif_salarie)) AS BIGINT) AS max_length FROM company_records
UNION ALL
SELECT 'CATEGORIE_JURIDIQUE' AS column_path, CAST(max(length(categorie_juridique)) AS BIGINT) AS max_length FROM company_records
UNION ALL
SELECT 'DATE_CREATION' AS column_path, CAST(max(length(date_creation)) AS BIGINT) AS max_length FROM company_records
UNION ALL
SELECT 'ETAT_ADMINISTRATIF' AS column_path, CAST(max(length(etat_administratif)) AS BIGINT) AS max_length FROM company_records
UNION ALL
SELECT '_SOURCE' AS column_path, CAST(max(length(_source)) AS BIGINT) AS max_length FROM company_records
UNION ALL
SELECT '_FILE' AS column_path, CAST(max(length(_file)) AS BIGINT) AS max_length FROM company_records
