-- Rows, late rows (over two days) and rows landed before their update, per source and UTC landing day.
SELECT _source AS source, CAST(timezone('UTC', _landed_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (epoch_us(_landed_at) - epoch_us(date_mise_a_jour)) / 1000000.0 > 2 * 86400.0) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE (epoch_us(_landed_at) - epoch_us(date_mise_a_jour)) / 1000000.0 < 0) AS BIGINT) AS future_rows,
       CAST(max(floor((epoch_us(_landed_at) - epoch_us(date_mise_a_jour)) / 1000000.0)) AS BIGINT) AS max_lag_seconds
FROM company_records
GROUP BY 1, 2
