-- Purchases and revenue under the single exact action type 'purchase'.
WITH a AS (
    SELECT ad_id, date_start, unnest(from_json(raw_actions, '[{"action_type":"VARCHAR","value":"VARCHAR"}]')) AS e
    FROM ad_daily WHERE json_valid(raw_actions) AND json_type(raw_actions) = 'ARRAY'),
v AS (
    SELECT ad_id, date_start, unnest(from_json(raw_action_values, '[{"action_type":"VARCHAR","value":"VARCHAR"}]')) AS e
    FROM ad_daily WHERE json_valid(raw_action_values) AND json_type(raw_action_values) = 'ARRAY'),
pc AS (
    SELECT ad_id, date_start,
           sum(CASE WHEN regexp_full_match(e.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(e.value AS DOUBLE))
                    THEN try_cast(trunc(try_cast(e.value AS DOUBLE)) AS BIGINT) ELSE 0 END) AS n
    FROM a WHERE e.action_type = 'purchase' GROUP BY ALL),
rv AS (
    SELECT ad_id, date_start,
           sum(CASE WHEN regexp_full_match(e.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND abs(try_cast(e.value AS DOUBLE)) < 1e12
                    THEN try_cast(e.value AS DECIMAL(18, 6)) ELSE 0 END) AS r
    FROM v WHERE e.action_type = 'purchase' GROUP BY ALL)
SELECT d.ad_id, d.date_start, d.purchases AS purchases_stored, coalesce(pc.n, 0) AS purchases_one_type,
       CAST(coalesce(rv.r, 0) AS DECIMAL(18, 6)) AS revenue_one_type
FROM ad_daily d LEFT JOIN pc USING (ad_id, date_start) LEFT JOIN rv USING (ad_id, date_start)
