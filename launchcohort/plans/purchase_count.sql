-- Purchases of each stored ad-day recomputed from its raw action list.
WITH lists AS (
    SELECT ad_id, date_start,
           CASE WHEN json_valid(raw_actions) AND json_type(raw_actions) = 'ARRAY'
                THEN from_json(raw_actions, '[{"action_type":"VARCHAR","value":"VARCHAR"}]') END AS items
    FROM ad_daily),
elems AS (
    SELECT ad_id, date_start, unnest(items) AS e FROM lists WHERE items IS NOT NULL)
SELECT l.ad_id, l.date_start,
       coalesce(sum(CASE WHEN regexp_full_match(e.e.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          AND isfinite(try_cast(e.e.value AS DOUBLE))
                         THEN try_cast(trunc(try_cast(e.e.value AS DOUBLE)) AS BIGINT) ELSE 0 END)
                FILTER (WHERE lower(e.e.action_type) LIKE '%purchase%'), 0) AS purchases_from_actions,
       CAST(count(e.e) FILTER (WHERE lower(e.e.action_type) LIKE '%purchase%') AS INTEGER) AS purchase_types
FROM lists l LEFT JOIN elems e ON e.ad_id = l.ad_id AND e.date_start = l.date_start
GROUP BY l.ad_id, l.date_start
