-- Distinct ads and total purchases per cohort of the paid-day detail.
WITH paid AS (SELECT * FROM ad_daily WHERE lower(campaign_name) LIKE '%testing%' AND spend > 0),
launch AS (SELECT ad_id, min(date_start) AS first_spend_date FROM paid GROUP BY ad_id)
SELECT CAST(date_trunc('week', l.first_spend_date) AS DATE) AS cohort_week,
       count(DISTINCT p.ad_id) AS assets, CAST(sum(coalesce(p.purchases, 0)) AS BIGINT) AS hits
FROM paid p JOIN launch l USING (ad_id)
WHERE p.date_start - l.first_spend_date BETWEEN 0 AND 27
GROUP BY 1
