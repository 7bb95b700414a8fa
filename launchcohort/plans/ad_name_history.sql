-- Runs of days in which an ad's names and ids stay the same.
WITH rows AS (
    SELECT *, (ad_name, adset_id, adset_name, campaign_id, campaign_name) AS names,
           row_number() OVER (PARTITION BY ad_id ORDER BY date_start) AS k FROM ad_daily),
marked AS (
    SELECT b.*, sum(CASE WHEN a.ad_id IS NULL OR a.ad_name IS DISTINCT FROM b.ad_name OR a.adset_id IS DISTINCT FROM b.adset_id
                           OR a.adset_name IS DISTINCT FROM b.adset_name OR a.campaign_id IS DISTINCT FROM b.campaign_id
                           OR a.campaign_name IS DISTINCT FROM b.campaign_name THEN 1 ELSE 0 END)
                 OVER (PARTITION BY b.ad_id ORDER BY b.k) AS version
    FROM rows b LEFT JOIN rows a ON a.ad_id = b.ad_id AND a.k = b.k - 1)
SELECT ad_id, CAST(version AS INTEGER) AS version, min(date_start) AS valid_from,
       CAST(lead(min(date_start)) OVER (PARTITION BY ad_id ORDER BY version) - 1 AS DATE) AS valid_to,
       ad_name, adset_id, adset_name, campaign_id, campaign_name, count(*) AS days, coalesce(sum(spend), 0) AS spend
FROM marked GROUP BY ad_id, version, ad_name, adset_id, adset_name, campaign_id, campaign_name
