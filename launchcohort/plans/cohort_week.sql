-- Cohort Monday and ISO weekday of each testing ad's launch.
SELECT ad_id, first_spend_date, CAST(date_trunc('week', first_spend_date) AS DATE) AS cohort_week,
       CAST(isodow(first_spend_date) AS INTEGER) AS launch_weekday
FROM (SELECT ad_id, min(date_start) AS first_spend_date FROM ad_daily
      WHERE lower(campaign_name) LIKE '%testing%' AND spend > 0 GROUP BY ad_id)
