-- Per landing source: rows, files, landing days, landing span, last update and legal units.
SELECT _source AS source, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT _file) AS BIGINT) AS files,
       CAST(count(DISTINCT CAST(timezone('UTC', _landed_at) AS DATE)) AS BIGINT) AS days,
       timezone('UTC', min(_landed_at)) AS first_landed, timezone('UTC', max(_landed_at)) AS last_landed,
       timezone('UTC', max(date_mise_a_jour)) AS last_update, CAST(count(DISTINCT siren) AS BIGINT) AS units
FROM company_records
GROUP BY _source
