-- Written shapes of DATE_CREATION and how many are real calendar dates.
WITH shaped AS (
    SELECT date_creation AS v,
           CASE WHEN date_creation IS NULL THEN 'null'
                WHEN date_creation = '' THEN 'empty'
                WHEN regexp_full_match(date_creation, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso_date'
                WHEN regexp_full_match(date_creation, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN 'iso_datetime'
                WHEN regexp_full_match(date_creation, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'dmy_slash'
                ELSE 'other' END AS shape
    FROM company_records
), dated AS (
    SELECT shape,
           CASE shape WHEN 'iso_date' THEN try_strptime(v, '%Y-%m-%d')
                      WHEN 'iso_datetime' THEN try_strptime(substr(v, 1, 10), '%Y-%m-%d')
                      WHEN 'dmy_slash' THEN try_strptime(v, '%d/%m/%Y') END AS d
    FROM shaped
)
SELECT 'DATE_CREATION' AS column_path, shape, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d IS NOT NULL AND year(d) >= 1) AS BIGINT) AS real_dates
FROM dated
GROUP BY shape
