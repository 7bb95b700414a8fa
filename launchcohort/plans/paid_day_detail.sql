-- Paid testing days in each ad's first 28 days, with cohort labels and daily ROAS.
WITH paid AS (SELECT * FROM ad_daily WHERE lower(campaign_name) LIKE '%testing%' AND spend > 0),
launch AS (SELECT ad_id, min(date_start) AS first_spend_date FROM paid GROUP BY ad_id)
SELECT p.ad_id, p.ad_name, p.adset_id, p.adset_name, p.campaign_id, p.campaign_name, p.date_start,
       p.impressions, p.spend, p.purchases, p.revenue, l.first_spend_date,
       CAST(1 + floor((p.date_start - l.first_spend_date) / 7) AS INTEGER) AS week_offset,
       CAST(date_trunc('week', l.first_spend_date) AS DATE) AS cohort_week,
       CAST(p.revenue AS DOUBLE) / CAST(p.spend AS DOUBLE) AS roas
FROM paid p JOIN launch l USING (ad_id)
WHERE p.date_start - l.first_spend_date BETWEEN 0 AND 27
