-- First paid day of each testing ad.
SELECT ad_id, min(date_start) AS first_spend_date
FROM ad_daily
WHERE lower(campaign_name) LIKE '%testing%' AND spend > 0
GROUP BY ad_id
