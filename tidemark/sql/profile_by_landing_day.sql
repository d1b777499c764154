-- NULL share of every top-level scalar column per UTC landing day.
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, '_ID' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(_id) AS BIGINT) AS null_count, (count(*) - count(_id))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'SIREN' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(siren) AS BIGINT) AS null_count, (count(*) - count(siren))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'SIRET' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(siret) AS BIGINT) AS null_count, (count(*) - count(siret))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'NOM_RAISON_SOCIALE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(nom_raison_sociale) AS BIGINT) AS null_count, (count(*) - count(nom_raison_sociale))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'ACTIVITE_PRINCIPALE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(activite_principale) AS BIGINT) AS null_count, (count(*) - count(activite_principale))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'ANNEE_CATEGORIE_ENTREPRISE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(annee_categorie_entreprise) AS BIGINT) AS null_count, (count(*) - count(annee_categorie_entreprise))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'ANNEE_TRANCHE_EFFECTIF_SALARIE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(annee_tranche_effectif_salarie) AS BIGINT) AS null_count, (count(*) - count(annee_tranche_effectif_salarie))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'TRANCHE_EFFECTIF_SALARIE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(tranche_effectif_salarie) AS BIGINT) AS null_count, (count(*) - count(tranche_effectif_salarie))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'CATEGORIE_JURIDIQUE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(categorie_juridique) AS BIGINT) AS null_count, (count(*) - count(categorie_juridique))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'DATE_CREATION' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(date_creation) AS BIGINT) AS null_count, (count(*) - count(date_creation))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'DATE_FERMETURE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(date_fermeture) AS BIGINT) AS null_count, (count(*) - count(date_fermeture))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'ETAT_ADMINISTRATIF' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(etat_administratif) AS BIGINT) AS null_count, (count(*) - count(etat_administratif))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'CAPITAL_EUR' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(capital_eur) AS BIGINT) AS null_count, (count(*) - count(capital_eur))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'IDENTIFIANTS' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(identifiants) AS BIGINT) AS null_count, (count(*) - count(identifiants))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, 'DATE_MISE_A_JOUR' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(date_mise_a_jour) AS BIGINT) AS null_count, (count(*) - count(date_mise_a_jour))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, '_SOURCE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(_source) AS BIGINT) AS null_count, (count(*) - count(_source))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, '_FILE' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(_file) AS BIGINT) AS null_count, (count(*) - count(_file))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', _landed_at) AS DATE) AS day, '_LANDED_AT' AS column_path, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(_landed_at) AS BIGINT) AS null_count, (count(*) - count(_landed_at))::DOUBLE / count(*) AS null_ratio
FROM company_records GROUP BY 1
