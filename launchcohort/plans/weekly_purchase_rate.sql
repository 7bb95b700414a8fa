-- Share of each cohort's ads whose purchases in a week sum above zero, weeks 1-4.
WITH paid AS (SELECT * FROM ad_daily WHERE lower(campaign_name) LIKE '%testing%' AND spend > 0),
launch AS (SELECT ad_id, min(date_start) AS first_spend_date FROM paid GROUP BY ad_id),
detail AS (
    SELECT p.ad_id, coalesce(p.purchases, 0) AS purchases,
           CAST(1 + floor((p.date_start - l.first_spend_date) / 7) AS INTEGER) AS week_offset,
           CAST(date_trunc('week', l.first_spend_date) AS DATE) AS cohort_week
    FROM paid p JOIN launch l USING (ad_id)
    WHERE p.date_start - l.first_spend_date BETWEEN 0 AND 27),
assets AS (SELECT cohort_week, count(DISTINCT ad_id) AS assets FROM detail GROUP BY 1),
per_ad AS (SELECT cohort_week, week_offset, ad_id, sum(purchases) AS p FROM detail GROUP BY ALL),
buying AS (SELECT cohort_week, week_offset, count(*) FILTER (WHERE p > 0) AS b FROM per_ad GROUP BY ALL)
SELECT a.cohort_week, w.week_offset, coalesce(b.b, 0) AS buying_ads, a.assets,
       coalesce(b.b, 0) * 100.0 / a.assets AS rate
FROM assets a CROSS JOIN (SELECT CAST(range AS INTEGER) AS week_offset FROM range(1, 5)) w
LEFT JOIN buying b ON b.cohort_week = a.cohort_week AND b.week_offset = w.week_offset
