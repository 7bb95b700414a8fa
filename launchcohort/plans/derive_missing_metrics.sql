-- Stored purchases and revenue; each column is derived from the action lists only when it is
-- null in every row, otherwise nulls become 0.
WITH counts AS (SELECT count(purchases) AS n_p, count(revenue) AS n_r FROM ad_daily),
a AS (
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
    FROM a WHERE lower(e.action_type) LIKE '%purchase%' GROUP BY ALL),
rv AS (
    SELECT ad_id, date_start,
           sum(CASE WHEN regexp_full_match(e.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND abs(try_cast(e.value AS DOUBLE)) < 1e12
                    THEN try_cast(e.value AS DECIMAL(18, 6)) ELSE 0 END) AS r
    FROM v WHERE lower(e.action_type) LIKE '%purchase%' GROUP BY ALL)
SELECT d.ad_id, d.date_start,
       CASE WHEN c.n_p = 0 THEN coalesce(pc.n, 0) ELSE coalesce(d.purchases, 0) END AS purchases,
       CAST(CASE WHEN c.n_r = 0 THEN coalesce(rv.r, 0) ELSE coalesce(d.revenue, 0) END AS DECIMAL(18, 6)) AS revenue
FROM ad_daily d CROSS JOIN counts c LEFT JOIN pc USING (ad_id, date_start) LEFT JOIN rv USING (ad_id, date_start)
