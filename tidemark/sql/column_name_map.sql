-- Each top-level column of company_records beside both normalized names, with rename and collision flags.
WITH cols AS (
    SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name AS original_name,
           translate(upper(column_name), ' -@.', '____') AS normalized,
           regexp_replace(upper(column_name), '[^A-Za-z0-9_]', '_', 'g') AS normalized_nested
    FROM information_schema.columns
    WHERE table_name = 'company_records'
)
SELECT ordinal, original_name, normalized, normalized_nested,
       normalized <> original_name AS changed,
       count(*) OVER (PARTITION BY normalized) > 1 AS collides
FROM cols
