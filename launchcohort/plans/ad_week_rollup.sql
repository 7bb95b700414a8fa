-- Sums per ad-week over in-window testing rows, with the number of daily rows.
WITH rows AS (SELECT * FROM ad_daily WHERE lower(campaign_name) LIKE '%testing%'),
launch AS (SELECT ad_id, min(date_start) AS first_spend_date FROM rows WHERE spend > 0 GROUP BY ad_id)
SELECT CAST(date_trunc('week', l.first_spend_date) AS DATE) AS cohort_week,
       CAST(1 + floor((r.date_start - l.first_spend_date) / 7) AS INTEGER) AS week_offset,
       r.ad_id,
       CAST(sum(coalesce(r.spend, 0)) AS DECIMAL(28, 6)) AS spend,
       CAST(sum(coalesce(r.purchases, 0)) AS BIGINT) AS purchases,
       CAST(sum(coalesce(r.revenue, 0)) AS DECIMAL(28, 6)) AS revenue,
       count(*) AS days
FROM rows r JOIN launch l USING (ad_id)
WHERE r.date_start - l.first_spend_date BETWEEN 0 AND 27
GROUP BY ALL
