-- Cohort-input columns of Testing facts in the first quarter of 2026.
SELECT ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, date_start,
       impressions, spend, purchases, revenue
FROM ad_daily
WHERE date_start BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
  AND lower(campaign_name) LIKE '%testing%'
