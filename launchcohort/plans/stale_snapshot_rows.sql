-- Snapshot rows of ads stored under more than one cohort week.
WITH per_ad AS (SELECT ad_id, max(cohort_week) AS latest_cohort_week, count(DISTINCT cohort_week) AS n
                FROM ad_week_snapshots GROUP BY ad_id)
SELECT s.cohort_week, s.week_offset, s.ad_id, p.latest_cohort_week,
       s.cohort_week = p.latest_cohort_week AS is_latest, s.spend, s.purchases, s.hit_cum
FROM ad_week_snapshots s JOIN per_ad p USING (ad_id)
WHERE p.n > 1
