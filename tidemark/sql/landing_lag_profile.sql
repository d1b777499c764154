-- Landing delay per source: range, mean and nearest-rank median and 95th percentile.
WITH lags AS (
    SELECT _source AS source, (epoch_us(_landed_at) - epoch_us(date_mise_a_jour)) / 1000000.0 AS lag FROM company_records WHERE date_mise_a_jour IS NOT NULL
)
SELECT source, CAST(count(*) AS BIGINT) AS n, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS mean_lag,
       quantile_disc(lag, 0.5) AS p50, quantile_disc(lag, 0.95) AS p95
FROM lags
GROUP BY source
