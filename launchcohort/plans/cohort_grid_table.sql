-- Hit percentage per cohort and week, for whole cohorts (null campaign) and for each launch campaign.
WITH ads AS (
    SELECT cohort_week, ad_id, min(campaign_id) AS campaign_id, min(campaign_name_at_launch) AS campaign_name,
           min(week_offset) FILTER (WHERE hit_bucket = 1) AS first_hit
    FROM ({cohort_ad_week}) GROUP BY cohort_week, ad_id),
levels AS (
    SELECT cohort_week, first_hit, NULL AS campaign_id, NULL AS campaign_name FROM ads
    UNION ALL
    SELECT cohort_week, first_hit, campaign_id, campaign_name FROM ads WHERE campaign_id IS NOT NULL)
SELECT cohort_week, CAST(week AS INTEGER) AS week_offset,
       count(*) FILTER (WHERE first_hit <= week) * 100.0 / count(*) AS hit_pct,
       count(*) AS total_ads, campaign_id, min(campaign_name) AS campaign_name
FROM levels, range(1, 5) AS weeks(week)
GROUP BY cohort_week, campaign_id, week
