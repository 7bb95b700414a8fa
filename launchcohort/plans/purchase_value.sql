-- Revenue of each stored ad-day recomputed from its raw action-value list.
WITH lists AS (
    SELECT ad_id, date_start,
           CASE WHEN json_valid(raw_action_values) AND json_type(raw_action_values) = 'ARRAY'
                THEN from_json(raw_action_values, '[{"action_type":"VARCHAR","value":"VARCHAR"}]') END AS items
    FROM ad_daily),
elems AS (
    SELECT ad_id, date_start, unnest(items) AS e FROM lists WHERE items IS NOT NULL)
SELECT l.ad_id, l.date_start,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(e.e.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                               AND abs(try_cast(e.e.value AS DOUBLE)) < 1e12
                              THEN try_cast(e.e.value AS DECIMAL(18, 6)) ELSE 0 END)
                     FILTER (WHERE lower(e.e.action_type) LIKE '%purchase%'), 0) AS DECIMAL(18, 6)) AS revenue_from_actions
FROM lists l LEFT JOIN elems e ON e.ad_id = l.ad_id AND e.date_start = l.date_start
GROUP BY l.ad_id, l.date_start
