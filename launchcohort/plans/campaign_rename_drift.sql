-- Launched testing ads with in-window days whose campaign name no longer contains testing.
WITH launch AS (SELECT ad_id, min(date_start) AS first_spend_date FROM ad_daily
                WHERE lower(campaign_name) LIKE '%testing%' AND spend > 0 GROUP BY ad_id),
win AS (SELECT d.*, l.first_spend_date, coalesce(lower(d.campaign_name) LIKE '%testing%', false) AS in_test
        FROM ad_daily d JOIN launch l USING (ad_id)
        WHERE d.date_start - l.first_spend_date BETWEEN 0 AND 27)
SELECT ad_id, first_spend_date, CAST(date_trunc('week', first_spend_date) AS DATE) AS cohort_week,
       count(*) AS window_days, count(*) FILTER (WHERE NOT in_test) AS excluded_days,
       CAST(sum(coalesce(spend, 0)) FILTER (WHERE NOT in_test) AS DECIMAL(28, 6)) AS excluded_spend,
       CAST(sum(coalesce(purchases, 0)) FILTER (WHERE NOT in_test) AS BIGINT) AS excluded_purchases,
       (array_agg(campaign_name ORDER BY date_start DESC))[1] AS last_campaign_name
FROM win GROUP BY ad_id, first_spend_date
HAVING count(*) FILTER (WHERE NOT in_test) > 0
