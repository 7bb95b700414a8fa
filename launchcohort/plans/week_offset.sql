-- Week since launch of each in-window testing row.
WITH rows AS (SELECT * FROM ad_daily WHERE lower(campaign_name) LIKE '%testing%'),
launch AS (SELECT ad_id, min(date_start) AS first_spend_date FROM rows WHERE spend > 0 GROUP BY ad_id)
SELECT r.ad_id, r.date_start, CAST(r.date_start - l.first_spend_date AS INTEGER) AS days_since_launch,
       CAST(1 + floor((r.date_start - l.first_spend_date) / 7) AS INTEGER) AS week_offset
FROM rows r JOIN launch l USING (ad_id)
WHERE r.date_start - l.first_spend_date BETWEEN 0 AND 27
