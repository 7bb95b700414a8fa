-- Each closed ad-week's hit flag over the latest facts, and over what was known the day after it closed.
WITH landed AS ({landed_reports}),
reports AS (SELECT * FROM ({normalize_insights:insight_rows=landed})),
latest AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY ad_id, date_start ORDER BY fetched_at DESC, fetch_id DESC, page_no DESC,
                               spend DESC, purchases DESC, revenue DESC, campaign_name DESC NULLS LAST) = 1),
facts AS (
    SELECT ad_id, date_start, campaign_name, spend, purchases, revenue FROM latest
    UNION ALL
    SELECT DISTINCT ad_id, date_start, campaign_name, coalesce(spend, 0), coalesce(purchases, 0), coalesce(revenue, 0)
    FROM ad_daily ANTI JOIN latest USING (ad_id, date_start)),
rows AS (SELECT * FROM facts WHERE lower(campaign_name) LIKE '%testing%'),
days AS (
    SELECT rows.*, CAST(date_trunc('week', launch) AS DATE) AS cohort_week, CAST(1 + floor((date_start - launch) / 7) AS INTEGER) AS week,
           launch + 7 * week - 1 AS closes
    FROM rows JOIN (SELECT ad_id, min(date_start) AS launch FROM rows WHERE spend > 0 GROUP BY ad_id) USING (ad_id)
    WHERE date_start - launch BETWEEN 0 AND 27),
early AS (
    SELECT d.ad_id, d.date_start, r.spend, r.purchases, r.revenue
    FROM days d JOIN reports r ON r.ad_id = d.ad_id AND r.date_start = d.date_start AND CAST(r.fetched_at AS DATE) <= d.closes + 1
    QUALIFY row_number() OVER (PARTITION BY d.ad_id, d.date_start ORDER BY r.fetched_at DESC, r.fetch_id DESC, r.page_no DESC,
                               r.spend DESC, r.purchases DESC, r.revenue DESC) = 1),
kept AS (
    SELECT DISTINCT d.ad_id, d.date_start, coalesce(s.spend, 0) AS spend, coalesce(s.purchases, 0) AS purchases, coalesce(s.revenue, 0) AS revenue
    FROM (days ANTI JOIN early USING (ad_id, date_start)) d JOIN ad_daily s
      ON s.ad_id = d.ad_id AND s.date_start = d.date_start AND (s.updated_at IS NULL OR CAST(s.updated_at AS DATE) <= d.closes + 1)),
weeks AS (
    SELECT cohort_week, week AS week_offset, ad_id, count(*) AS days, count(e.ad_id) AS early_days, sum(d.purchases) AS purchases,
           coalesce(sum(e.purchases), 0) AS early_purchases, sum(d.spend) AS spend, sum(d.revenue) AS revenue,
           coalesce(sum(e.spend), 0) AS early_spend, coalesce(sum(e.revenue), 0) AS early_revenue
    FROM days d LEFT JOIN (FROM early UNION ALL FROM kept) e USING (ad_id, date_start)
    WHERE closes <= DATE '2026-11-30' GROUP BY ALL)
SELECT cohort_week, week_offset, ad_id, days, early_days, purchases, early_purchases,
       CAST(purchases >= 10 AND spend > 0 AND revenue >= 1.4 * spend AS INTEGER) AS hit,
       CAST(early_purchases >= 10 AND early_spend > 0 AND early_revenue >= 1.4 * early_spend AS INTEGER) AS early_hit, hit <> early_hit AS changed
FROM weeks
