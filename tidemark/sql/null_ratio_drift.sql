-- Each landing day's NULL share per source and column beside the source's previous landing day.
WITH daily AS (
    SELECT _source AS source, '_ID' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(_id))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'SIREN' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(siren))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'SIRET' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(siret))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'NOM_RAISON_SOCIALE' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(nom_raison_sociale))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'ACTIVITE_PRINCIPALE' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(activite_principale))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'ANNEE_CATEGORIE_ENTREPRISE' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(annee_categorie_entreprise))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'ANNEE_TRANCHE_EFFECTIF_SALARIE' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(annee_tranche_effectif_salarie))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'TRANCHE_EFFECTIF_SALARIE' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(tranche_effectif_salarie))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'CATEGORIE_JURIDIQUE' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(categorie_juridique))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'DATE_CREATION' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(date_creation))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'DATE_FERMETURE' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(date_fermeture))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'ETAT_ADMINISTRATIF' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(etat_administratif))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'CAPITAL_EUR' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(capital_eur))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'IDENTIFIANTS' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(identifiants))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, 'DATE_MISE_A_JOUR' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(date_mise_a_jour))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, '_SOURCE' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(_source))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, '_FILE' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(_file))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
    UNION ALL
SELECT _source AS source, '_LANDED_AT' AS column_path, CAST(timezone('UTC', _landed_at) AS DATE) AS day,
           (count(*) - count(_landed_at))::DOUBLE / count(*) AS null_ratio
    FROM company_records GROUP BY 1, 3
), ordered AS (
    SELECT *, lag(day) OVER (PARTITION BY source, column_path ORDER BY day) AS prev_day,
           lag(null_ratio) OVER (PARTITION BY source, column_path ORDER BY day) AS prev_null_ratio
    FROM daily
)
SELECT source, column_path, day, null_ratio, prev_day, prev_null_ratio, null_ratio - prev_null_ratio AS change
FROM ordered
