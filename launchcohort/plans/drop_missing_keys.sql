-- Per fetch: landed, kept and skipped rows under the key rules.
WITH r AS (
    SELECT fetch_id,
           ad_id IS NULL OR ad_id = ''
           OR NOT coalesce(regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
           OR try_strptime(date_start, '%Y-%m-%d') IS NULL AS bad
    FROM insight_rows)
SELECT fetch_id, count(*) AS rows, count(*) FILTER (WHERE NOT bad) AS kept, count(*) FILTER (WHERE bad) AS skipped
FROM r GROUP BY fetch_id
