-- Each launched ad's first hit week by the stored purchases and by the single type 'purchase'.
WITH once AS ({anchored_purchase_count}),
rows AS (
    SELECT DISTINCT ad_id, date_start, coalesce(d.spend, 0) AS spend, coalesce(d.purchases, 0) AS purchases,
           coalesce(d.revenue, 0) AS revenue, o.purchases_one_type AS once, o.revenue_one_type AS once_revenue
    FROM ad_daily d JOIN once o USING (ad_id, date_start) WHERE lower(campaign_name) LIKE '%testing%'),
weeks AS (
    SELECT ad_id, date_trunc('week', launch)::DATE AS cohort_week, CAST(1 + floor((date_start - launch) / 7) AS INTEGER) AS week,
           sum(spend) AS spend, sum(purchases) AS purchases, sum(revenue) AS revenue, sum(once) AS once, sum(once_revenue) AS once_revenue
    FROM rows JOIN (SELECT ad_id, min(date_start) AS launch FROM rows WHERE spend > 0 GROUP BY ad_id) USING (ad_id)
    WHERE date_start - launch BETWEEN 0 AND 27 GROUP BY ALL),
ads AS (
    SELECT ad_id, cohort_week, sum(spend) AS spend, sum(purchases) AS purchases_all, sum(once) AS purchases_once,
           min(week) FILTER (WHERE purchases >= 10 AND spend > 0 AND revenue >= 1.4 * spend) AS first_hit_all,
           min(week) FILTER (WHERE once >= 10 AND spend > 0 AND once_revenue >= 1.4 * spend) AS first_hit_once
    FROM weeks GROUP BY ad_id, cohort_week)
SELECT *, CASE WHEN first_hit_all IS NULL AND first_hit_once IS NULL THEN 'miss' WHEN first_hit_once IS NULL THEN 'overcounted'
               WHEN first_hit_all IS NULL THEN 'undercounted' ELSE 'hit' END AS verdict
FROM ads
