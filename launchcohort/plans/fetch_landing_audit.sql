-- Per report request: landed rows (rows table plus page elements), usable rows, distinct
-- ad-days, exact repeats and error pages.
WITH elems AS (
    SELECT fetch_id, unnest(from_json(json_extract(body, '$.data'),
        '[{"date_start":"VARCHAR","date_stop":"VARCHAR","ad_id":"VARCHAR","ad_name":"VARCHAR","adset_id":"VARCHAR","adset_name":"VARCHAR","campaign_id":"VARCHAR","campaign_name":"VARCHAR","impressions":"VARCHAR","reach":"VARCHAR","spend":"VARCHAR","ctr":"VARCHAR","actions":"JSON","action_values":"JSON"}]')) AS e
    FROM insight_pages
    WHERE http_status = 200 AND json_type(json_extract(body, '$.data')) = 'ARRAY'),
landed AS (
    SELECT fetch_id, date_start, date_stop, ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name,
           impressions, reach, spend, ctr, actions, action_values
    FROM insight_rows
    UNION ALL
    SELECT fetch_id, e.date_start, e.date_stop, e.ad_id, e.ad_name, e.adset_id, e.adset_name, e.campaign_id,
           e.campaign_name, e.impressions, e.reach, e.spend, e.ctr, CAST(e.actions AS VARCHAR), CAST(e.action_values AS VARCHAR)
    FROM elems),
marked AS (
    SELECT *, ad_id IS NOT NULL AND ad_id <> ''
              AND coalesce(regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
              AND try_strptime(date_start, '%Y-%m-%d') IS NOT NULL AS usable
    FROM landed),
per_fetch AS (
    SELECT fetch_id, count(*) AS rows, count(*) FILTER (WHERE usable) AS usable,
           count(DISTINCT (ad_id, date_start)) FILTER (WHERE usable) AS ad_days,
           count(*) - count(DISTINCT (date_start, date_stop, ad_id, ad_name, adset_id, adset_name, campaign_id,
                                      campaign_name, impressions, reach, spend, ctr, actions, action_values)) AS repeats
    FROM marked GROUP BY fetch_id),
errors AS (SELECT fetch_id, count(*) AS error_pages FROM insight_pages WHERE http_status <> 200 GROUP BY fetch_id)
SELECT r.fetch_id, r.job, r.status, r.attempt,
       coalesce(p.rows, 0) AS rows, coalesce(p.usable, 0) AS usable, coalesce(p.ad_days, 0) AS ad_days,
       coalesce(p.repeats, 0) AS repeats, coalesce(e.error_pages, 0) AS error_pages
FROM fetch_runs r LEFT JOIN per_fetch p USING (fetch_id) LEFT JOIN errors e USING (fetch_id)
