-- The ten most frequent values of every top-level string column.
WITH counts AS (
    SELECT 'SIREN' AS column_path, siren AS value, count(*) AS count FROM company_records WHERE siren IS NOT NULL GROUP BY siren
    UNION ALL
SELECT 'SIRET' AS column_path, siret AS value, count(*) AS count FROM company_records WHERE siret IS NOT NULL GROUP BY siret
    UNION ALL
SELECT 'NOM_RAISON_SOCIALE' AS column_path, nom_raison_sociale AS value, count(*) AS count FROM company_records WHERE nom_raison_sociale IS NOT NULL GROUP BY nom_raison_sociale
    UNION ALL
SELECT 'ACTIVITE_PRINCIPALE' AS column_path, activite_principale AS value, count(*) AS count FROM company_records WHERE activite_principale IS NOT NULL GROUP BY activite_principale
    UNION ALL
SELECT 'ANNEE_CATEGORIE_ENTREPRISE' AS column_path, annee_categorie_entreprise AS value, count(*) AS count FROM company_records WHERE annee_categorie_entreprise IS NOT NULL GROUP BY annee_categorie_entreprise
    UNION ALL
SELECT 'ANNEE_TRANCHE_EFFECTIF_SALARIE' AS column_path, annee_tranche_effectif_salarie AS value, count(*) AS count FROM company_records WHERE annee_tranche_effectif_salarie IS NOT NULL GROUP BY annee_tranche_effectif_salarie
    UNION ALL
SELECT 'TRANCHE_EFFECTIF_SALARIE' AS column_path, tranche_effectif_salarie AS value, count(*) AS count FROM company_records WHERE tranche_effectif_salarie IS NOT NULL GROUP BY tranche_effectif_salarie
    UNION ALL
SELECT 'CATEGORIE_JURIDIQUE' AS column_path, categorie_juridique AS value, count(*) AS count FROM company_records WHERE categorie_juridique IS NOT NULL GROUP BY categorie_juridique
    UNION ALL
SELECT 'DATE_CREATION' AS column_path, date_creation AS value, count(*) AS count FROM company_records WHERE date_creation IS NOT NULL GROUP BY date_creation
    UNION ALL
SELECT 'ETAT_ADMINISTRATIF' AS column_path, etat_administratif AS value, count(*) AS count FROM company_records WHERE etat_administratif IS NOT NULL GROUP BY etat_administratif
    UNION ALL
SELECT '_SOURCE' AS column_path, _source AS value, count(*) AS count FROM company_records WHERE _source IS NOT NULL GROUP BY _source
    UNION ALL
SELECT '_FILE' AS column_path, _file AS value, count(*) AS count FROM company_records WHERE _file IS NOT NULL GROUP BY _file
), ranked AS (
    SELECT column_path, value, count,
           row_number() OVER (PARTITION BY column_path ORDER BY count DESC, value ASC) AS rank
    FROM counts
)
SELECT column_path, CAST(rank AS INTEGER) AS rank, value, CAST(count AS BIGINT) AS count
FROM ranked WHERE rank <= 10
