-- Key constraint violations of the landed rows.
WITH r AS (
    SELECT ad_id, ad_id IS NULL OR ad_id = '' AS bad_id,
           CASE WHEN regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(date_start, '%Y-%m-%d')::DATE END AS day
    FROM insight_rows),
dups AS (SELECT count(*) AS n FROM (SELECT ad_id, day FROM r WHERE NOT bad_id AND day IS NOT NULL
                                    GROUP BY ad_id, day HAVING count(*) > 1))
SELECT 'ad_id_not_null' AS constraint_name, count(*) FILTER (WHERE bad_id) AS violations, count(*) AS rows_checked FROM r
UNION ALL
SELECT 'date_start_not_null', count(*) FILTER (WHERE day IS NULL), count(*) FROM r
UNION ALL
SELECT 'key_unique', (SELECT n FROM dups), count(*) FROM r
