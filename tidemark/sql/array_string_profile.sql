-- Element counts and longest element of every array of strings.
SELECT 'COMPLEMENTS.liste_idcc' AS column_path,
       CAST(coalesce(sum(len(complements.liste_idcc)), 0) AS BIGINT) AS element_count,
       CAST(coalesce(sum(len(list_filter(complements.liste_idcc, lambda x: x IS NULL))), 0) AS BIGINT) AS null_element_count,
       CAST(max(list_max(list_transform(complements.liste_idcc, lambda x: length(x)))) AS BIGINT) AS max_length
FROM company_records
UNION ALL
SELECT 'TAGS' AS column_path,
       CAST(coalesce(sum(len(tags)), 0) AS BIGINT) AS element_count,
       CAST(coalesce(sum(len(list_filter(tags, lambda x: x IS NULL))), 0) AS BIGINT) AS null_element_count,
       CAST(max(list_max(list_transform(tags, lambda x: length(x)))) AS BIGINT) AS max_length
FROM company_records
