-- Each distinct landed date text with its strict ISO parse.
SELECT date_start AS date_text,
       CASE WHEN regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(date_start, '%Y-%m-%d')::DATE END AS report_date,
       strftime(CASE WHEN regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(date_start, '%Y-%m-%d')::DATE END, '%Y-%m-%d') AS iso_text,
       count(*) AS rows
FROM insight_rows GROUP BY date_start
