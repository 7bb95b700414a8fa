-- Per report date: ad-days whose latest report the stored facts lack, or hold with other metrics.
WITH landed AS ({landed_reports}),
latest AS (
    SELECT * FROM ({normalize_insights:insight_rows=landed})
    QUALIFY row_number() OVER (PARTITION BY ad_id, date_start ORDER BY fetched_at DESC, fetch_id DESC, page_no DESC,
                               impressions DESC, spend DESC, purchases DESC, revenue DESC) = 1),
stored AS (
    SELECT DISTINCT ad_id, date_start, coalesce(impressions, 0) AS impressions, coalesce(spend, 0) AS spend,
           coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue FROM ad_daily)
SELECT date_start, count(l.ad_id) AS landed, count(s.ad_id) AS stored,
       count(*) FILTER (WHERE s.ad_id IS NULL) AS missing,
       count(*) FILTER (WHERE (l.impressions, l.spend, l.purchases, l.revenue) <> (s.impressions, s.spend, s.purchases, s.revenue)
                        AND l.ad_id IS NOT NULL AND s.ad_id IS NOT NULL) AS outdated,
       count(*) FILTER (WHERE l.ad_id IS NULL) AS unreported,
       coalesce(sum(l.spend - coalesce(s.spend, 0)) FILTER (WHERE l.ad_id IS NOT NULL), 0) AS spend_gap
FROM latest l FULL JOIN stored s USING (ad_id, date_start)
GROUP BY date_start
