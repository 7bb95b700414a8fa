-- Ad-week facts of one backfill fetch's landed rows, without the store.
WITH audited AS (
    SELECT * FROM insight_rows
    WHERE fetch_id IN (SELECT fetch_id FROM fetch_runs WHERE job = 'backfill' AND since = DATE '2026-06-01'
                       AND CAST(timezone('UTC', requested_at) AS DATE) = DATE '2026-11-20'))
SELECT * FROM ({ad_weeks_of_reports})
