-- Rows of company_records and elements at every array level.
SELECT '' AS level_path, CAST(count(*) AS BIGINT) AS row_count FROM company_records
UNION ALL
SELECT 'COMPLEMENTS.collectivite_territoriale.elus[]', CAST(coalesce(sum(len(complements.collectivite_territoriale.elus)), 0) AS BIGINT) FROM company_records
UNION ALL
SELECT 'COMPLEMENTS.liste_idcc[]', CAST(coalesce(sum(len(complements.liste_idcc)), 0) AS BIGINT) FROM company_records
UNION ALL
SELECT 'DIRIGEANTS[]', CAST(coalesce(sum(len(dirigeants)), 0) AS BIGINT) FROM company_records
UNION ALL
SELECT 'FINANCES[]', CAST(coalesce(sum(len(finances)), 0) AS BIGINT) FROM company_records
UNION ALL
SELECT 'TAGS[]', CAST(coalesce(sum(len(tags)), 0) AS BIGINT) FROM company_records
UNION ALL
SELECT 'COORDONNEES_HISTORIQUES[]', CAST(coalesce(sum(len(coordonnees_historiques)), 0) AS BIGINT) FROM company_records
UNION ALL
SELECT 'COORDONNEES_HISTORIQUES[][]', CAST(coalesce(sum(inner_len), 0) AS BIGINT)
FROM (SELECT len(UNNEST(coordonnees_historiques)) AS inner_len FROM company_records)
