-- The daily job's ad-week rows: landed pages merged into the stored facts (latest arrival by
-- fetched_at, page_id, element position), then the rebuild as of 2026-12-01 over the merged facts.
WITH page_elements AS (
    SELECT page_id, fetched_at, unnest(range(1, len(items) + 1)) AS element_no,
           unnest(items, recursive := true)
    FROM (SELECT page_id, fetched_at, from_json(json_extract(body, '$.data'),
              '[{"date_start":"VARCHAR","date_stop":"VARCHAR","ad_id":"VARCHAR","ad_name":"VARCHAR","adset_id":"VARCHAR","adset_name":"VARCHAR","campaign_id":"VARCHAR","campaign_name":"VARCHAR","impressions":"VARCHAR","reach":"VARCHAR","spend":"VARCHAR","ctr":"VARCHAR","actions":"JSON","action_values":"JSON"}]') AS items
          FROM insight_pages
          WHERE http_status = 200 AND json_type(json_extract(body, '$.data')) = 'ARRAY')),
keyed AS (
    SELECT *, row_number() OVER () AS rid
    FROM page_elements
    WHERE ad_id IS NOT NULL AND ad_id <> ''
      AND regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date_start, '%Y-%m-%d') IS NOT NULL),
num AS (
    SELECT *,
           regexp_full_match(impressions, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_i,
           regexp_full_match(reach, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_r,
           regexp_full_match(spend, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_s,
           regexp_full_match(ctr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_c
    FROM keyed),
acts AS (
    SELECT rid, unnest(from_json(actions, '[{"action_type":"VARCHAR","value":"VARCHAR"}]')) AS e
    FROM keyed WHERE json_valid(actions) AND json_type(actions) = 'ARRAY'),
vals AS (
    SELECT rid, unnest(from_json(action_values, '[{"action_type":"VARCHAR","value":"VARCHAR"}]')) AS e
    FROM keyed WHERE json_valid(action_values) AND json_type(action_values) = 'ARRAY'),
p AS (
    SELECT rid, sum(CASE WHEN regexp_full_match(e.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          AND isfinite(try_cast(e.value AS DOUBLE))
                         THEN try_cast(trunc(try_cast(e.value AS DOUBLE)) AS BIGINT) ELSE 0 END) AS purchases
    FROM acts WHERE lower(e.action_type) LIKE '%purchase%' GROUP BY rid),
r AS (
    SELECT rid, sum(CASE WHEN regexp_full_match(e.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          AND abs(try_cast(e.value AS DOUBLE)) < 1e12
                         THEN try_cast(e.value AS DECIMAL(18, 6)) ELSE 0 END) AS revenue
    FROM vals WHERE lower(e.action_type) LIKE '%purchase%' GROUP BY rid),
normalized AS (
SELECT n.page_id, n.element_no, n.fetched_at, n.ad_id, n.ad_name, n.adset_id, n.adset_name,
       n.campaign_id, n.campaign_name, try_strptime(n.date_start, '%Y-%m-%d')::DATE AS date_start,
       CASE WHEN n.ok_i AND isfinite(try_cast(n.impressions AS DOUBLE))
            THEN coalesce(try_cast(trunc(try_cast(n.impressions AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS impressions,
       CASE WHEN n.ok_r AND isfinite(try_cast(n.reach AS DOUBLE))
            THEN coalesce(try_cast(trunc(try_cast(n.reach AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS reach,
       CASE WHEN n.ok_s AND abs(try_cast(n.spend AS DOUBLE)) < 1e12
            THEN coalesce(try_cast(n.spend AS DECIMAL(18, 6)), 0) ELSE 0 END AS spend,
       CASE WHEN n.ok_c AND isfinite(try_cast(n.ctr AS DOUBLE)) THEN try_cast(n.ctr AS DOUBLE) ELSE 0.0 END AS ctr,
       coalesce(p.purchases, 0) AS purchases,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(18, 6)) AS revenue,
       n.actions AS raw_actions, n.action_values AS raw_action_values
FROM num n LEFT JOIN p USING (rid) LEFT JOIN r USING (rid)
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, date_start
                                                ORDER BY fetched_at DESC, page_id DESC, element_no DESC) AS k
                   FROM normalized) WHERE k = 1),
merged AS (
    SELECT ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, date_start, impressions, spend, purchases, revenue
    FROM ad_daily d WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.ad_id = d.ad_id AND l.date_start = d.date_start)
    UNION ALL
    SELECT ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, date_start, impressions, spend, purchases, revenue
    FROM latest),
rows AS (
    SELECT ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, date_start,
           coalesce(spend, 0) AS spend, coalesce(purchases, 0) AS purchases,
           coalesce(revenue, 0) AS revenue
    FROM merged
    WHERE lower(campaign_name) LIKE '%testing%'
      AND date_start BETWEEN DATE '2026-12-01' - 365 AND DATE '2026-12-01'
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
