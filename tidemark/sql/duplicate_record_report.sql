-- Per source: rows, distinct rows over all columns, exact repeats, ids on several rows and ids whose rows differ.
WITH per_id AS (
    SELECT _source, _id, count(*) AS n FROM company_records GROUP BY _source, _id
), variants AS (
    SELECT _source, _id, count(*) AS v FROM (SELECT DISTINCT * FROM company_records) GROUP BY _source, _id
)
SELECT p._source AS source, CAST(sum(p.n) AS BIGINT) AS rows, CAST(sum(v.v) AS BIGINT) AS distinct_rows,
       CAST(sum(p.n) - sum(v.v) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE p._id IS NOT NULL AND p.n > 1) AS BIGINT) AS repeated_ids,
       CAST(count(*) FILTER (WHERE p._id IS NOT NULL AND v.v > 1) AS BIGINT) AS conflicting_ids
FROM per_id p JOIN variants v ON p._source = v._source AND p._id IS NOT DISTINCT FROM v._id
GROUP BY p._source
