-- Page elements in the eleven-column cohort input (audit rule: empty ids kept).
WITH elems AS (
    SELECT row_number() OVER () AS rid, x.e AS e FROM (
        SELECT unnest(from_json(json_extract(body, '$.data'),
            '[{"date_start":"VARCHAR","ad_id":"VARCHAR","ad_name":"VARCHAR","adset_id":"VARCHAR","adset_name":"VARCHAR","campaign_id":"VARCHAR","campaign_name":"VARCHAR","impressions":"VARCHAR","spend":"VARCHAR","actions":"JSON","action_values":"JSON"}]')) AS e
        FROM insight_pages
        WHERE http_status = 200 AND json_type(json_extract(body, '$.data')) = 'ARRAY') x),
kept AS (
    SELECT * FROM (SELECT rid, e.* FROM elems)
    WHERE ad_id IS NOT NULL AND regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date_start, '%Y-%m-%d') IS NOT NULL),
acts AS (
    SELECT rid, unnest(from_json(actions, '[{"action_type":"VARCHAR","value":"VARCHAR"}]')) AS a
    FROM kept WHERE json_type(actions) = 'ARRAY'),
vals AS (
    SELECT rid, unnest(from_json(action_values, '[{"action_type":"VARCHAR","value":"VARCHAR"}]')) AS a
    FROM kept WHERE json_type(action_values) = 'ARRAY'),
p AS (
    SELECT rid, sum(CASE WHEN regexp_full_match(a.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          AND isfinite(try_cast(a.value AS DOUBLE))
                         THEN try_cast(trunc(try_cast(a.value AS DOUBLE)) AS BIGINT) ELSE 0 END) AS purchases
    FROM acts WHERE lower(a.action_type) LIKE '%purchase%' GROUP BY rid),
r AS (
    SELECT rid, sum(CASE WHEN regexp_full_match(a.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          AND abs(try_cast(a.value AS DOUBLE)) < 1e12
                         THEN try_cast(a.value AS DECIMAL(18, 6)) ELSE 0 END) AS revenue
    FROM vals WHERE lower(a.action_type) LIKE '%purchase%' GROUP BY rid)
SELECT k.ad_id, k.ad_name, k.adset_id, k.adset_name, k.campaign_id, k.campaign_name,
       try_strptime(k.date_start, '%Y-%m-%d')::DATE AS date_start,
       CASE WHEN regexp_full_match(k.impressions, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(k.impressions AS DOUBLE))
            THEN coalesce(try_cast(trunc(try_cast(k.impressions AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS impressions,
       CASE WHEN regexp_full_match(k.spend, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND abs(try_cast(k.spend AS DOUBLE)) < 1e12
            THEN coalesce(try_cast(k.spend AS DECIMAL(18, 6)), 0) ELSE 0 END AS spend,
       coalesce(p.purchases, 0) AS purchases, CAST(coalesce(r.revenue, 0) AS DECIMAL(18, 6)) AS revenue
FROM kept k LEFT JOIN p USING (rid) LEFT JOIN r USING (rid)
