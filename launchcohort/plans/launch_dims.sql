-- Launch-day ids and names per testing ad (smallest name tuple on ties).
WITH rows AS (SELECT * FROM ad_daily WHERE lower(campaign_name) LIKE '%testing%'),
launch AS (SELECT ad_id, min(date_start) AS first_spend_date FROM rows WHERE spend > 0 GROUP BY ad_id),
firsts AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.ad_id ORDER BY r.ad_name NULLS FIRST, r.adset_id NULLS FIRST,
                                   r.adset_name NULLS FIRST, r.campaign_id NULLS FIRST, r.campaign_name NULLS FIRST) AS k
    FROM rows r JOIN launch l ON r.ad_id = l.ad_id AND r.date_start = l.first_spend_date)
SELECT ad_id, ad_name AS ad_name_at_launch, adset_id, adset_name AS adset_name_at_launch,
       campaign_id, campaign_name AS campaign_name_at_launch
FROM firsts WHERE k = 1
