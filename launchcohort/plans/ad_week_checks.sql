-- Guardrail counts over the ad-week rows.
WITH ad_week AS (
WITH rows AS (
    SELECT ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, date_start,
           coalesce(spend, 0) AS spend, coalesce(purchases, 0) AS purchases,
           coalesce(revenue, 0) AS revenue
    FROM ad_daily
    WHERE lower(campaign_name) LIKE '%testing%'
),
launch AS (
    SELECT ad_id, min(date_start) AS first_spend_date FROM rows WHERE spend > 0 GROUP BY ad_id
),
win AS (
    SELECT r.*, l.first_spend_date, (r.date_start - l.first_spend_date) AS days
    FROM rows r JOIN launch l USING (ad_id)
    WHERE r.date_start - l.first_spend_date BETWEEN 0 AND 27
),
dims AS (
    SELECT ad_id,
           arg_min(ad_name, (ad_name, adset_id, adset_name, campaign_id, campaign_name)) AS ad_name_at_launch,
           arg_min(adset_id, (ad_name, adset_id, adset_name, campaign_id, campaign_name)) AS adset_id,
           arg_min(adset_name, (ad_name, adset_id, adset_name, campaign_id, campaign_name)) AS adset_name_at_launch,
           arg_min(campaign_id, (ad_name, adset_id, adset_name, campaign_id, campaign_name)) AS campaign_id,
           arg_min(campaign_name, (ad_name, adset_id, adset_name, campaign_id, campaign_name)) AS campaign_name_at_launch
    FROM win WHERE date_start = first_spend_date GROUP BY ad_id
),
weeks AS (
    SELECT CAST(date_trunc('week', first_spend_date) AS DATE) AS cohort_week,
           CAST(1 + floor(days / 7) AS INTEGER) AS week_offset, ad_id,
           CAST(sum(spend) AS DECIMAL(28, 6)) AS spend,
           CAST(sum(purchases) AS BIGINT) AS purchases,
           CAST(sum(revenue) AS DECIMAL(28, 6)) AS revenue
    FROM win GROUP BY ALL
),
flagged AS (
    SELECT *,
           CASE WHEN spend > 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) ELSE 0.0 END AS roas,
           CAST(purchases >= 10 AND spend > 0 AND revenue >= 1.4 * spend AS INTEGER) AS hit_bucket
    FROM weeks
)
SELECT f.cohort_week, f.week_offset, f.ad_id, d.ad_name_at_launch, d.adset_id,
       d.adset_name_at_launch, d.campaign_id, d.campaign_name_at_launch,
       f.spend, f.purchases, f.revenue, f.roas, f.hit_bucket,
       CAST(max(f.hit_bucket) OVER (PARTITION BY f.cohort_week, f.ad_id ORDER BY f.week_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS hit_cum
FROM flagged f LEFT JOIN dims d USING (ad_id)
)
SELECT count(*) AS rows, count(*) FILTER (WHERE week_offset IS NULL OR week_offset NOT BETWEEN 1 AND 4) AS bad_week_offset,
       count(*) FILTER (WHERE hit_cum < hit_bucket) AS hit_cum_below_bucket,
       count(*) FILTER (WHERE hit_cum < prev_max) AS hit_cum_falls
FROM (SELECT *, max(hit_cum) OVER (PARTITION BY cohort_week, ad_id ORDER BY week_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM ad_week)
