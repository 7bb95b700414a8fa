-- First versus latest landed report per ad-day landed in two or more fetches.
WITH keyed AS (
    SELECT *, row_number() OVER () AS rid
    FROM insight_rows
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
SELECT n.fetch_id, n.page_no, n.fetched_at, n.ad_id, n.ad_name, n.adset_id, n.adset_name,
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
per_key AS (
    SELECT ad_id, date_start, count(DISTINCT fetch_id) AS fetches,
           arg_min(purchases, (fetched_at, fetch_id, page_no, purchases, revenue)) AS first_purchases,
           arg_max(purchases, (fetched_at, fetch_id, page_no, purchases, revenue)) AS last_purchases,
           arg_min(revenue, (fetched_at, fetch_id, page_no, purchases, revenue)) AS first_revenue,
           arg_max(revenue, (fetched_at, fetch_id, page_no, purchases, revenue)) AS last_revenue,
           arg_max(fetched_at, (fetched_at, fetch_id, page_no, purchases, revenue)) AS last_at
    FROM normalized GROUP BY ad_id, date_start)
SELECT ad_id, date_start, fetches, first_purchases, last_purchases, last_purchases - first_purchases AS purchases_delta,
       first_revenue, last_revenue, CAST(last_revenue - first_revenue AS DECIMAL(18, 6)) AS revenue_delta,
       CAST(CAST(timezone('UTC', last_at) AS DATE) - date_start AS INTEGER) AS lag_days
FROM per_key WHERE fetches >= 2
