-- Launched ads with a paid day after their four test weeks: what they cost and earned then.
WITH launches AS (
    SELECT ad_id, min(date_start) AS launch FROM ad_daily WHERE spend > 0 AND lower(campaign_name) LIKE '%testing%' GROUP BY ad_id),
later AS (
    SELECT ad_id, coalesce(sum(spend), 0) AS later_spend, coalesce(sum(purchases), 0) AS later_purchases,
           coalesce(sum(revenue), 0) AS later_revenue, max(date_start) FILTER (WHERE spend > 0) AS last_paid_date
    FROM ad_daily JOIN launches USING (ad_id) WHERE date_start >= launch + 28 GROUP BY ad_id),
tested AS (
    SELECT ad_id, cohort_week, max(hit_bucket) AS hit, sum(spend) AS test_spend, sum(revenue) AS test_revenue
    FROM ({cohort_ad_week}) GROUP BY ad_id, cohort_week)
SELECT ad_id, cohort_week, hit, test_spend, test_revenue, later_spend, later_purchases, later_revenue,
       CASE WHEN later_spend > 0 THEN CAST(later_revenue AS DOUBLE) / CAST(later_spend AS DOUBLE) ELSE 0 END AS later_roas,
       last_paid_date, later_spend > 0 AND later_revenue >= 1.4 * later_spend AS still_pays
FROM tested JOIN later USING (ad_id) WHERE last_paid_date IS NOT NULL
