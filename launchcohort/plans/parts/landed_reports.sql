-- Every landed report as text, from rows and from response pages, each with its place in its fetch.
WITH elements AS (
    SELECT fetch_id, page_no, fetched_at, page_id * 1000000 + unnest(range(1, len(items) + 1)) AS place, unnest(items, recursive := true)
    FROM (SELECT *, from_json(json_extract(body, '$.data'),
              '[{"date_start":"VARCHAR","date_stop":"VARCHAR","ad_id":"VARCHAR","ad_name":"VARCHAR","adset_id":"VARCHAR","adset_name":"VARCHAR","campaign_id":"VARCHAR","campaign_name":"VARCHAR","impressions":"VARCHAR","reach":"VARCHAR","spend":"VARCHAR","ctr":"VARCHAR","actions":"JSON","action_values":"JSON"}]') AS items
          FROM insight_pages
          WHERE http_status = 200 AND json_type(json_extract(body, '$.data')) = 'ARRAY'))
SELECT fetch_id, page_no, fetched_at, page_no AS place, date_start, date_stop, ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name,
       impressions, reach, spend, ctr, actions, action_values
FROM insight_rows
UNION ALL BY NAME
SELECT * REPLACE (CAST(actions AS VARCHAR) AS actions, CAST(action_values AS VARCHAR) AS action_values) FROM elements
