-- Launch over all history versus within 180 days before 2026-10-31, per testing ad.
WITH per_ad AS (
    SELECT ad_id,
           min(date_start) FILTER (WHERE spend > 0) AS true_launch,
           min(date_start) FILTER (WHERE spend > 0 AND date_start BETWEEN DATE '2026-10-31' - 180 AND DATE '2026-10-31') AS scan_launch
    FROM ad_daily WHERE lower(campaign_name) LIKE '%testing%' GROUP BY ad_id)
SELECT ad_id, true_launch, scan_launch,
       CAST(date_trunc('week', true_launch) AS DATE) AS true_cohort_week,
       CAST(date_trunc('week', scan_launch) AS DATE) AS scan_cohort_week,
       coalesce(scan_launch IS NOT NULL AND scan_launch <> true_launch, false) AS drifted
FROM per_ad WHERE true_launch IS NOT NULL
