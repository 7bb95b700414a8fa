-- Testing rows of launched ads with their launch and days since launch.
WITH rows AS (SELECT * FROM ad_daily WHERE lower(campaign_name) LIKE '%testing%'),
launch AS (SELECT ad_id, min(date_start) AS first_spend_date FROM rows WHERE spend > 0 GROUP BY ad_id)
SELECT r.ad_id, r.date_start, r.spend, r.purchases, r.revenue, l.first_spend_date,
       CAST(r.date_start - l.first_spend_date AS INTEGER) AS days_since_launch
FROM rows r JOIN launch l USING (ad_id)
