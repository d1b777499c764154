-- The full quality report of company_records computed separately for every landing source.
WITH sources AS (SELECT DISTINCT _source FROM company_records)
SELECT s._source AS source, 1 AS ordinal, '_ID' AS column_path, 'Numeric' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(_id) AS nc, NULL AS ml, min(_id) AS mn, max(_id) AS mx, avg(CAST(_id AS DOUBLE)) AS mean,
           min(_id) AS mne, max(_id) AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 2 AS ordinal, 'SIREN' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(siren) AS nc, max(length(siren)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 3 AS ordinal, 'SIRET' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(siret) AS nc, max(length(siret)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 4 AS ordinal, 'NOM_RAISON_SOCIALE' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(nom_raison_sociale) AS nc, max(length(nom_raison_sociale)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 5 AS ordinal, 'ACTIVITE_PRINCIPALE' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(activite_principale) AS nc, max(length(activite_principale)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 6 AS ordinal, 'ANNEE_CATEGORIE_ENTREPRISE' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(annee_categorie_entreprise) AS nc, max(length(annee_categorie_entreprise)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 7 AS ordinal, 'ANNEE_TRANCHE_EFFECTIF_SALARIE' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(annee_tranche_effectif_salarie) AS nc, max(length(annee_tranche_effectif_salarie)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 8 AS ordinal, 'TRANCHE_EFFECTIF_SALARIE' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(tranche_effectif_salarie) AS nc, max(length(tranche_effectif_salarie)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 9 AS ordinal, 'CATEGORIE_JURIDIQUE' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(categorie_juridique) AS nc, max(length(categorie_juridique)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 10 AS ordinal, 'DATE_CREATION' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(date_creation) AS nc, max(length(date_creation)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 11 AS ordinal, 'DATE_FERMETURE' AS column_path, 'DateType()' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(date_fermeture) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 12 AS ordinal, 'ETAT_ADMINISTRATIF' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(etat_administratif) AS nc, max(length(etat_administratif)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 13 AS ordinal, 'CAPITAL_EUR' AS column_path, 'Numeric' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(capital_eur) AS nc, NULL AS ml, min(capital_eur) AS mn, max(capital_eur) AS mx, avg(CAST(capital_eur AS DOUBLE)) AS mean,
           min(capital_eur) AS mne, max(capital_eur) AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 14 AS ordinal, 'SIEGE.adresse' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE siege.adresse IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 15 AS ordinal, 'SIEGE.code_postal' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE siege.code_postal IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 16 AS ordinal, 'SIEGE.commune' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE siege.commune IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 17 AS ordinal, 'SIEGE.latitude' AS column_path, 'Numeric' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE siege.latitude IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 18 AS ordinal, 'SIEGE.longitude' AS column_path, 'Numeric' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE siege.longitude IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 19 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.code' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE complements.collectivite_territoriale.code IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 20 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.code_insee' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE complements.collectivite_territoriale.code_insee IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 21 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.elus[].nom' AS column_path, 'String' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE el IS NULL OR el.nom IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM (SELECT _source, UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 22 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.elus[].prenoms' AS column_path, 'String' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE el IS NULL OR el.prenoms IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM (SELECT _source, UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 23 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.elus[].age' AS column_path, 'Numeric' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE el IS NULL OR el.age IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM (SELECT _source, UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 24 AS ordinal, 'COMPLEMENTS.collectivite_territoriale.elus[].fonction' AS column_path, 'String' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE el IS NULL OR el.fonction IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM (SELECT _source, UNNEST(complements.collectivite_territoriale.elus) AS el FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 25 AS ordinal, 'COMPLEMENTS.convention_collective_renseignee' AS column_path, 'BooleanType()' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE complements.convention_collective_renseignee IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 26 AS ordinal, 'COMPLEMENTS.est_entrepreneur_individuel' AS column_path, 'BooleanType()' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE complements.est_entrepreneur_individuel IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 27 AS ordinal, 'COMPLEMENTS.liste_idcc' AS column_path, 'String' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE complements.liste_idcc IS NULL) AS nc, max(list_max(list_transform(complements.liste_idcc, lambda x: length(x)))) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 28 AS ordinal, 'DIRIGEANTS[].nom' AS column_path, 'String' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE el IS NULL OR el.nom IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM (SELECT _source, UNNEST(dirigeants) AS el FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 29 AS ordinal, 'DIRIGEANTS[].prenoms' AS column_path, 'String' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE el IS NULL OR el.prenoms IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM (SELECT _source, UNNEST(dirigeants) AS el FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 30 AS ordinal, 'DIRIGEANTS[].qualite' AS column_path, 'String' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE el IS NULL OR el.qualite IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM (SELECT _source, UNNEST(dirigeants) AS el FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 31 AS ordinal, 'DIRIGEANTS[].annee_de_naissance' AS column_path, 'Numeric' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE el IS NULL OR el.annee_de_naissance IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM (SELECT _source, UNNEST(dirigeants) AS el FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 32 AS ordinal, 'FINANCES[].annee' AS column_path, 'Numeric' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE el IS NULL OR el.annee IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM (SELECT _source, UNNEST(finances) AS el FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 33 AS ordinal, 'FINANCES[].ca' AS column_path, 'Numeric' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE el IS NULL OR el.ca IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM (SELECT _source, UNNEST(finances) AS el FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 34 AS ordinal, 'FINANCES[].resultat_net' AS column_path, 'Numeric' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE el IS NULL OR el.resultat_net IS NULL) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM (SELECT _source, UNNEST(finances) AS el FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 35 AS ordinal, 'TAGS' AS column_path, 'String' AS type_label,
       1 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE tags IS NULL) AS nc, max(list_max(list_transform(tags, lambda x: length(x)))) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 36 AS ordinal, 'COORDONNEES_HISTORIQUES[]' AS column_path, 'Numeric' AS type_label,
       2 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) FILTER (WHERE inner_arr IS NULL) AS nc, NULL AS ml, min(list_min(inner_arr)) AS mn, max(list_max(inner_arr)) AS mx, sum(list_sum(list_filter(inner_arr, lambda x: x IS NOT NULL))) / sum(len(list_filter(inner_arr, lambda x: x IS NOT NULL))) AS mean,
           min(list_min(inner_arr)) AS mne, max(list_max(inner_arr)) AS mxe
    FROM (SELECT _source, UNNEST(coordonnees_historiques) AS inner_arr FROM company_records) GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 37 AS ordinal, 'IDENTIFIANTS' AS column_path, 'MapType(StringType(), StringType(), True)' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(identifiants) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 38 AS ordinal, 'DATE_MISE_A_JOUR' AS column_path, 'TimestampType()' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(date_mise_a_jour) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 39 AS ordinal, '_SOURCE' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(_source) AS nc, max(length(_source)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 40 AS ordinal, '_FILE' AS column_path, 'String' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(_file) AS nc, max(length(_file)) AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
UNION ALL
SELECT s._source AS source, 41 AS ordinal, '_LANDED_AT' AS column_path, 'TimestampType()' AS type_label,
       0 AS array_depth, CAST(coalesce(m.rc, 0) AS BIGINT) AS row_count, CAST(coalesce(m.nc, 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(m.rc, 0) > 0 THEN m.nc::DOUBLE / m.rc ELSE 0.0 END AS null_ratio,
       CAST(m.ml AS BIGINT) AS max_length, CAST(m.mn AS DOUBLE) AS min_value, CAST(m.mx AS DOUBLE) AS max_value,
       CAST(m.mean AS DOUBLE) AS mean_value, CAST(m.mne AS VARCHAR) AS min_exact, CAST(m.mxe AS VARCHAR) AS max_exact
FROM sources s LEFT JOIN (
    SELECT _source, count(*) AS rc, count(*) - count(_landed_at) AS nc, NULL AS ml, NULL AS mn, NULL AS mx, NULL AS mean,
           NULL AS mne, NULL AS mxe
    FROM company_records GROUP BY _source
) m USING (_source)
