-- Ads launched under the same name (case and extra blanks aside) pooled, with how many became hits.
WITH weeks AS (
    SELECT *, trim(regexp_replace(lower(ad_name_at_launch), '[ \t\r\n]+', ' ', 'g')) AS creative FROM ({cohort_ad_week}))
SELECT creative, count(DISTINCT ad_id) AS ads, count(DISTINCT cohort_week) AS cohorts,
       count(DISTINCT ad_id) FILTER (WHERE hit_bucket = 1) AS hit_ads,
       count(DISTINCT ad_id) FILTER (WHERE hit_bucket = 1) * 100.0 / count(DISTINCT ad_id) AS hit_pct,
       sum(spend) AS spend, sum(purchases) AS purchases, sum(revenue) AS revenue,
       CASE WHEN sum(spend) > 0 THEN CAST(sum(revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) ELSE 0 END AS roas
FROM weeks GROUP BY creative
