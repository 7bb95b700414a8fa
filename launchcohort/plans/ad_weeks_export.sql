-- Rows of the packaged export: the served snapshot read (cohorts June to November 2026, testing campaigns, "hook 1" ads).
SELECT cohort_week, week_offset, ad_id, adset_name_at_launch, ad_name_at_launch, campaign_id,
       campaign_name_at_launch, spend, purchases, revenue, roas, hit_bucket, hit_cum
FROM ad_week_snapshots
WHERE cohort_week BETWEEN DATE '2026-06-01' AND DATE '2026-11-30'
  AND lower(campaign_name_at_launch) LIKE '%testing%'
  AND lower(ad_name_at_launch) LIKE '%hook 1%'
